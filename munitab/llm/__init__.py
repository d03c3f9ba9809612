"""Operators that turn raw web documents and conversations into training data.

Every operator takes DataFrames and returns DataFrames.  Per-row Python runs in
Arrow batches inside tasks that Spark partitions; models are small and bounded,
everything that grows with the corpus stays in Spark tables.
"""
