"""Run a corpus query from the command line: `python -m tickloom.llm near_duplicates DATA_DIR`."""

from tickloom.__main__ import main, get_module_queries
from tickloom.llm import queries

if __name__ == "__main__":
    main(queries=get_module_queries(queries))
