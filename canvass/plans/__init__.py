"""End-to-end jobs. Public functions named after a result table take ``(spark, base_dir)``,
read the raw tables under ``base_dir`` and return that table as a DataFrame; the
``*_frame`` functions are the same transforms over DataFrames, for reuse and tests."""
