"""fieldwork: Spark jobs for cleaning, modelling and verifying operational data.

Sub-packages:

* ``sources``   - declared-schema readers and writers (tables, lookup JSON, delimited text, archives)
* ``functions`` - Column -> Column expressions (buckets, bands, time parsing, unit conversion)
* ``operators`` - DataFrame -> DataFrame building blocks (cleaning, statistics, spatial, grids, models)
* ``plans``     - the jobs themselves, one function of ``(spark, root)`` per result table
* ``streaming`` - Structured Streaming versions of the incremental report jobs
"""
