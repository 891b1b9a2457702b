"""Pure-Python reference implementations, written for clarity and used to verify Spark results."""

import math
import re
from collections import Counter
from collections.abc import Collection, Iterable, Mapping

_DELETED = [
    r"[\w.+-]{1,64}@([a-z0-9-]{1,63}\.){1,8}[a-z]{2,24}",
    r"https?://\S+|\b([a-z0-9-]{1,63}\.){1,8}[a-z]{2,6}\b(/\S*)?",
    r"[#@()\-,_.:;]",
]


def clean(text: str) -> str | None:
    text = text.lower()
    for pattern in _DELETED:
        text = re.sub(pattern, "", text, flags=re.ASCII)
    return text.strip(" \t\r\n") or None


def tokens(text: str | None, stop_words: Collection[str] = ()) -> list[str]:
    all_tokens = re.findall(r"[a-z0-9']+", clean(text or "") or "")
    return [token for token in all_tokens if token not in stop_words]


def reference_ngrams(words: list[str], length: int) -> list[str]:
    return [" ".join(words[i : i + length]) for i in range(len(words) - length + 1)]


def terms(text: str, stop_words: Collection[str] = ()) -> list[str]:
    words = tokens(text, stop_words)
    return words + reference_ngrams(words, 2)


def reference_phrase_words(
    text: str, lemmas: Mapping[str, str], stop_words: Collection[str]
) -> list[str]:
    lemmatized = [lemmas.get(token, token).lower() for token in tokens(text)]
    return re.findall(
        r"[a-z0-9_]+",
        " ".join(lemma for lemma in lemmatized if lemma not in stop_words),
    )


def sentences(text: str) -> list[str]:
    segments = (
        segment.strip(" \t")
        for segment in re.split(r"[\r\n]|(?<=[.!?])(?=[ \t])", text)
    )
    return [segment for segment in segments if segment]


def examples(
    rows: Iterable[dict], stop_words: Collection[str]
) -> list[tuple[int, list[str]]]:
    return [
        (1 if row["label"] == 4 else row["label"], terms(row["text"], stop_words))
        for row in rows
        if row["text"] and row["label"] in (0, 1, 2, 4)
    ]


class HashedNaiveBayes:
    """Naive Bayes with Laplace (add-one) smoothing over a fixed-size feature space."""

    def __init__(self, labeled: list[tuple[int, list]], n_features: int):
        self.width = n_features
        self.sizes = Counter(label for label, _ in labeled)
        self.counts = {label: Counter() for label in self.sizes}
        for label, features in labeled:
            self.counts[label].update(features)
        self.totals = {
            label: counts.total() + n_features for label, counts in self.counts.items()
        }

    def probabilities(self, features: list) -> list[float]:
        scores = {
            label: math.log(self.sizes[label] + 1)
            + math.fsum(
                math.log((counts[f] + 1) / self.totals[label]) for f in features
            )
            for label, counts in self.counts.items()
        }
        unnormalized = [
            math.exp(scores.get(label, -math.inf) - max(scores.values()))
            for label in range(3)
        ]
        return [value / sum(unnormalized) for value in unnormalized]

    def predict(self, features: list) -> int:
        probs = self.probabilities(features)
        return probs.index(max(probs))

    def accuracy(self, labeled: list[tuple[int, list]]) -> float:
        return (
            100
            * sum(self.predict(features) == label for label, features in labeled)
            / len(labeled)
        )
