"""Entry point for `python -m venturelake` and `spark-submit`."""

from venturelake.cli import main

main()
