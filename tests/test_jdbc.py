"""JDBC scans against an in-process Derby database filled from the test tables."""

from __future__ import annotations

import uuid
from collections import Counter

from pyspark.sql import functions as F

from celltrace.plans import quality
from celltrace.sources import jdbc, lake
from tests.conftest import data_dir


SENTINEL = "<null>"  # made-up marker, reset to NULL inside the database


def _load(spark, df, url, table, string_cols):
    # Derby's Spark dialect binds NULL text as CLOB, so NULLs go in as a
    # marker and are reset with plain SQL afterwards.
    types = ", ".join(f"{c} VARCHAR(64)" for c in string_cols)
    marked = df.select(*[F.when(F.col(c).isNull(), SENTINEL).otherwise(F.col(c)).alias(c)
                         if c in string_cols else F.col(c) for c in df.columns])
    (marked.write.format("jdbc").option("url", url).option("dbtable", table)
     .option("createTableColumnTypes", types).mode("overwrite").save())
    conn = spark.sparkContext._jvm.java.sql.DriverManager.getConnection(url)
    try:
        st = conn.createStatement()
        for c in string_cols:
            st.executeUpdate(f"UPDATE {table} SET \"{c}\" = NULL WHERE \"{c}\" = '{SENTINEL}'")
    finally:
        conn.close()


def test_jdbc_scans_push_down_and_match(spark):
    d = data_dir("sf0.01")
    url = f"jdbc:derby:memory:ct{uuid.uuid4().hex[:8]};create=true"
    calls, events = lake.read_calls(spark, d), lake.read_events(spark, d)
    _load(spark, calls, url, "SIP", [c for c, t in calls.dtypes if t == "string"])
    _load(spark, events, url, "EBS", [c for c, t in events.dtypes if t == "string"])
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}

    got_calls = jdbc.jdbc_calls_partition(spark, url, "SIP", "2025-03-04", 10, props)
    plan = got_calls._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "part_date" in plan
    assert Counter(map(tuple, got_calls.collect())) == \
        Counter(map(tuple, quality.scan_calls_partition(spark, d).collect()))

    got_events = jdbc.jdbc_event_hour(spark, url, "EBS", "2025-03-04-10", props,
                                      time_bounds=(1741082400, 1741086000), num_partitions=4)
    assert got_events.rdd.getNumPartitions() == 4
    assert Counter(map(tuple, got_events.collect())) == \
        Counter(map(tuple, quality.scan_event_hour(spark, d).collect()))
