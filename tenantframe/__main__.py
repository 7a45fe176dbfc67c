"""Entry point for ``python -m tenantframe JOB DATA_DIR`` and ``spark-submit``."""

from tenantframe.cli import main

if __name__ == "__main__":
    main()
