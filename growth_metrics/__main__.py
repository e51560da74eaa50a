"""Run the CLI with ``python -m growth_metrics``, or pass this file to ``spark-submit``."""

from growth_metrics.cli import main

if __name__ == "__main__":
    main()
