"""DataFrame -> DataFrame operators: the stock fold, truck batching, word
counting, compaction, validation, reports and sketches."""
