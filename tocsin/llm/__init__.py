"""Text preparation for LLM training: archives, cleaning, deduplication, tokenization and search.

Operators that annotate documents keep all input columns and add their own. An input column with
the same name as an added one is overwritten; no other names are reserved. Each text is processed
whole, so several copies of it must fit in a task's memory.
"""
