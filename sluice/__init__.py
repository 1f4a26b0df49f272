"""CSV intake and data quality on Spark: gate landed files, validate and clean their records,
write repeatable per-batch outputs, in one run or incrementally as files arrive."""
