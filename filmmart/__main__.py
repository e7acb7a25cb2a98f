"""Entry point for ``python -m filmmart`` and ``spark-submit``."""

from filmmart.cli import main

if __name__ == "__main__":
    main()
