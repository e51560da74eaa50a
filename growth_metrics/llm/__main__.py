"""Run a job with ``python -m growth_metrics.llm``, or pass this file to ``spark-submit``."""

from growth_metrics.llm.cli import main

if __name__ == "__main__":
    main()
