"""Entry point for ``python -m zvirka JOB DATA_DIR OUT_DIR``."""

from zvirka.cli import main

if __name__ == "__main__":
    main()
