"""The baseball jobs. Each module holds pure DataFrame functions (tables in,
table out), ``*_job(spark, data_dir)`` entry points that read a data folder,
and reference SQL used by the tests to state the same results directly."""
