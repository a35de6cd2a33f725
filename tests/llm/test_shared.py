from pyspark.sql import functions as F

from riskloom.llm.shared import parted, stored


def test_only_rows_that_may_have_a_partner_are_left_to_join(spark):
    rows = spark.range(2000).withColumn("text", F.lit("words"))
    others = stored(spark.range(0, 2000, 100), "partners")
    doubtful, rest = ({r.id for r in part.collect()} for part in parted(rows, others, "id"))
    assert set(range(0, 2000, 100)) <= doubtful and len(doubtful) < 40
    assert doubtful | rest == set(range(2000)) and not doubtful & rest
    assert parted(rows, others.limit(0), "id")[0].count() == 0
