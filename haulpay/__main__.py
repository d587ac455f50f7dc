"""Entry point for ``python -m haulpay`` and for ``spark-submit``."""

from haulpay.cli import main

if __name__ == "__main__":
    main()
