"""Entry point for ``python -m cograph`` and for ``spark-submit``."""

from cograph.cli import main

main()
