"""Operations for preparing training text at scale: deduplication, filtering, scanning, mixing.

Each module holds one operator on DataFrames; ``casepanel.llm.jobs`` applies them to a folder
of tables. Operators read only the id and text columns that they name, so other columns,
whatever they are called, neither disturb them nor appear in their results. A null text counts
as an empty one everywhere.
"""
