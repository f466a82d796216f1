"""Entry point for the corpus commands: ``python -m tocsin.llm``."""

from tocsin.llm.cli import main

if __name__ == "__main__":
    main()
