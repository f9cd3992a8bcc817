"""carelens: daily health readings and regional care capacity on Spark.

The package lands raw extracts into bronze tables, cleans them into silver
tables (a dense daily panel and a trimmed facility registry), builds gold
tables (county capacity gaps, weekly health means, senior risk profiles),
checks declared data-quality rules, and runs the statistics that answer the
analysis questions (Welch's t-test, Pearson and Spearman correlation, linear
fits, histograms) as distributed DataFrame operations.

Layout:
    functions  column expressions shared by the operators (rounding, text, Student t)
    sources    schemas, CSV landing files, warehouse tables, publishing
    operators  single DataFrame operations (filters, joins, aggregates, tests)
    plans      the bronze, silver, gold and analysis tables built from operators
    streaming  continuous ingestion and a continuously updated weekly rollup
    jobs       one function per named job, taking (spark, tables_dir)
"""
