"""Entry point for ``python -m patronage``; see :mod:`patronage.cli`."""

from patronage.cli import main

if __name__ == "__main__":
    main()
