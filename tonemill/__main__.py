"""CLI entry point. Run ``python -m tonemill`` or pass this file to ``spark-submit``."""

from tonemill.cli import main

if __name__ == "__main__":
    main()
