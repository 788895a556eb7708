import pandas as pd
from pyspark.sql import functions as F

from tallyloom.llm.staging import staged


def test_python_gets_long_texts_a_few_megabytes_at_a_time(spark):
    @F.pandas_udf("bigint")
    def at_once(texts: pd.Series) -> pd.Series:
        return pd.Series(texts.str.len().sum(), index=texts.index)

    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(key, None)
    texts = spark.range(0, 8000, 1, 1).select(F.repeat(F.lit("x"), 3000).alias("text"))
    assert staged(texts.select(at_once("text").alias("size")), "test").agg(F.max("size")).first()[0] < 5e6
    assert spark.conf.get(key, None) == before
