import random
import shutil
from fractions import Fraction

import pytest
from pyspark.ml import Pipeline, classification, feature
from pyspark.ml.functions import vector_to_array
from pyspark.sql.functions import array, col

from tests.support import assert_rows, to_sorted_rows, settings
from tonemill.functions.fractions import exact_product, fraction_sort_key
from tonemill.functions.labels import PROBABILITY_COLUMNS
from tonemill.models.classifier import Classifier, ModelFolderError
from tonemill.models.explanations import get_indicative_terms
from tonemill.models.features import Featurizer
from tonemill.models.logistic import fit_logistic
from tonemill.models.naive_bayes import NaiveBayes
from tonemill.models.per_topic import TopicModels
from tonemill.models.store import ModelStore
from tonemill.plans.inputs import Inputs
from tonemill.sources.versions import UpdateId

LABELED_SCHEMA = "label int, text string"


@pytest.fixture
def score(table):
    def score_texts(model: Classifier, *texts: str) -> list[tuple]:
        scored_df = model.score(table(list(enumerate(texts)), "at int, text string"))
        return [
            row[1:]
            for row in to_sorted_rows(
                scored_df.select("at", "prediction", *PROBABILITY_COLUMNS)
            )
        ]

    return score_texts


def test_scores_match_hand_computed_values(model, score):
    expected = {
        "good": (1, 0.183673, 0.653061, 0.163265),
        "Bad, the SLOW": (0, 0.752322, 0.099071, 0.148607),
        "box box": (2, 0.153119, 0.120983, 0.725898),
        "unseen": (0, 0.375, 0.375, 0.25),
        " ": (0, 0.375, 0.375, 0.25),
    }
    actual = score(model, *expected, "", None)
    assert actual == [pytest.approx(row, abs=1e-6) for row in expected.values()]


def test_scores_match_spark_ml(spark, tables):
    inputs = Inputs(spark, tables)
    tokenized_df = inputs.train_examples.withColumn(
        "terms", inputs.featurizer().terms(col("text"))
    )
    stages = [
        feature.CountVectorizer(inputCol="terms", outputCol="features"),
        classification.NaiveBayes(smoothing=1.0),
    ]
    spark_ml_df = Pipeline(stages=stages).fit(tokenized_df).transform(tokenized_df)
    actual_df = inputs.model.score(inputs.train_examples.repartition(5))
    expected = to_sorted_rows(
        spark_ml_df.select("row_id", vector_to_array("probability"))
    )
    assert_rows(actual_df.select("row_id", array(*PROBABILITY_COLUMNS)), expected)


def test_scores_are_independent_of_arrow_batch_size(spark, tables):
    inputs = Inputs(spark, tables)
    expected = to_sorted_rows(inputs.model.score(inputs.read("posts")))
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        assert to_sorted_rows(inputs.model.score(inputs.read("posts"))) == expected


def test_class_without_examples_is_never_predicted(table, score):
    model = NaiveBayes.fit(
        table([(1, "up"), (2, "flat"), (2, "...")], LABELED_SCHEMA), Featurizer()
    )
    assert score(model, "up", "other") == [
        pytest.approx((1, 0.0, 4 / 7, 3 / 7)),
        pytest.approx((2, 0.0, 0.4, 0.6)),
    ]
    assert_rows(
        get_indicative_terms(model, min_count=1),
        [(1, 1, "up", 1, 2.0), (2, 1, "flat", 1, 2.0)],
    )


def test_model_with_empty_vocabulary_returns_priors(table, score):
    model = NaiveBayes.fit(table([(2, "...")], LABELED_SCHEMA), Featurizer())
    assert score(model, "any text") == [(2, 0.0, 0.0, 1.0)]
    assert to_sorted_rows(get_indicative_terms(model, min_count=0)) == []


def test_model_without_examples_returns_no_rows(table, score):
    assert (
        score(NaiveBayes.fit(table([], LABELED_SCHEMA), Featurizer()), "any text") == []
    )


def test_scoring_with_small_model_avoids_shuffle(spark, tables, model, capsys):
    model.score(Inputs(spark, tables).read("posts")).explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan
    assert plan.count("ArrowEvalPython") == 1


@pytest.mark.parametrize("buckets", [None, 64])
def test_save_load_round_trip_preserves_scores(spark, table, score, tmp_path, buckets):
    featurizer = Featurizer(("so",), order=3, buckets=buckets, last_start=3)
    model = NaiveBayes.fit(
        table([(0, "not so very good"), (1, "very good")], LABELED_SCHEMA),
        featurizer,
        0.5,
    )
    model.save(str(tmp_path / "model"))
    shutil.copytree(tmp_path / "model", tmp_path / "elsewhere")
    loaded_model = Classifier.load(spark, str(tmp_path / "elsewhere"))
    assert loaded_model.featurizer == featurizer
    assert score(loaded_model, "not very good", "new") == score(
        model, "not very good", "new"
    )
    with pytest.raises(FileExistsError):
        model.save(str(tmp_path / "model"))


@pytest.mark.parametrize(
    ("lost", "complaint"),
    [("_model.json", "has no _model.json"), ("part-*", "files of weights")],
)
def test_load_rejects_incomplete_model_folder(
    spark, model_path, tmp_path, lost, complaint
):
    shutil.copytree(model_path, tmp_path / "copy", ignore=shutil.ignore_patterns(lost))
    with pytest.raises(ModelFolderError, match=complaint):
        Classifier.load(spark, str(tmp_path / "copy"))


def test_load_rejects_missing_model_folder(spark, tmp_path):
    with pytest.raises(ModelFolderError, match="does not exist"):
        Classifier.load(spark, str(tmp_path / "nothing"))


def test_incremental_updates_match_full_fit_and_are_idempotent(spark, table, tmp_path):
    old_examples = [(0, "bad slow"), (1, "good")]
    new_examples = [(2, "new box"), (0, "bad")]
    store = ModelStore(spark, str(tmp_path))
    store.learn(
        table(old_examples, LABELED_SCHEMA), UpdateId("old"), start=Featurizer()
    )
    v1_parameters = to_sorted_rows(NaiveBayes.load(spark, store.path(1)).parameters())
    for _ in range(2):
        ModelStore(spark, str(tmp_path)).learn(
            table(new_examples, LABELED_SCHEMA), UpdateId("new")
        )

    full_model = NaiveBayes.fit(
        table(new_examples + old_examples, LABELED_SCHEMA), Featurizer()
    )
    assert store.latest()[0] == 2
    assert_rows(
        NaiveBayes.load(spark, str(tmp_path)).parameters(),
        to_sorted_rows(full_model.parameters()),
    )
    assert (
        to_sorted_rows(NaiveBayes.load(spark, store.path(1)).parameters())
        == v1_parameters
    )


@pytest.mark.parametrize("labels", [(0, 1, 2), (2, 0), (1,), ()])
def test_logistic_regression_fits_any_subset_of_classes(
    spark, table, score, tmp_path, labels
):
    examples = [(label, f"word{label} common") for label in labels] * 10
    fit_logistic(table(examples, LABELED_SCHEMA), Featurizer(buckets=256)).save(
        str(tmp_path / "model")
    )
    actual = score(
        Classifier.load(spark, str(tmp_path / "model")), *[f"word{n}" for n in labels]
    )
    assert tuple(prediction for prediction, *_ in actual) == labels
    with pytest.raises(ModelFolderError, match="NaiveBayes"):
        NaiveBayes.load(spark, str(tmp_path / "model"))


def test_topic_models_load_independently(spark, table, score, tmp_path):
    examples_by_topic = {
        "tea": [(1, "hot cup"), (0, "cold")],
        "ice": [(0, "hot"), (2, "cold cube")],
    }
    rows = [
        ([topic], *example)
        for topic, examples in examples_by_topic.items()
        for example in examples
    ]
    models = TopicModels(
        table(rows, f"topics array<string>, {LABELED_SCHEMA}"), Featurizer()
    )
    models.save(str(tmp_path / "all"))
    for topic, examples in examples_by_topic.items():
        loaded_model = NaiveBayes.load(spark, str(tmp_path / "all" / f"topic={topic}"))
        standalone_model = NaiveBayes.fit(table(examples, LABELED_SCHEMA), Featurizer())
        assert score(loaded_model, "hot cup", "cold") == score(
            standalone_model, "hot cup", "cold"
        )


def test_fraction_sort_key_is_exact_beyond_double_precision(table):
    rng, large_value = random.Random(3), 10**15
    near_ties = [
        tuple(large_value + rng.randint(0, 9) for _ in range(3)) for _ in range(200)
    ]
    values = near_ties + [
        (1, 1, 3),
        (2, 3, 18),
        (0, 5, 7),
        (large_value, large_value, 1),
    ]
    sort_key = fraction_sort_key(exact_product(col("a"), col("b")), col("c"))
    actual = (
        table(values, "a bigint, b bigint, c bigint")
        .orderBy(sort_key, "a", "b", "c")
        .collect()
    )
    assert actual == sorted(values, key=lambda v: (Fraction(v[0] * v[1], v[2]), v))
