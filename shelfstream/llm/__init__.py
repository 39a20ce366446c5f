"""Training-data preparation: filter, de-duplicate, decontaminate, tokenize and pack text.

Every operator takes and returns DataFrames.  Python runs only inside tasks,
on Arrow batches; what a task keeps in memory is bounded by its partition or by
a documented parameter, and what is broadcast has a stated size bound.
"""
