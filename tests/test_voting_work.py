"""Tests for task skew in the voting model."""

from starmart.operators import voting
from starmart.runtime.scratch import materialize
from tests.work import recording_shuffle_reads


def test_large_model_distributes_examples_across_tasks(
    spark, many_partitions, settings, monkeypatch
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "20k"})
    monkeypatch.setattr(voting, "EXAMPLES_PER_TASK", 500)
    columns = (
        "id AS row_id",
        "'all' AS stratum",
        "array(md5(string(id DIV 4))) AS features",
    )
    examples_df = materialize(
        spark.range(8000).selectExpr(*columns, "array(string(id DIV 4 % 2)) AS labels")
    )
    with recording_shuffle_reads(spark) as shuffle_reads:
        rows = (
            voting.train(examples_df, smoothing=1.0, min_evidence=0.25)
            .predict(examples_df, "row_id")
            .collect()
        )
    assert len(rows) == 8000 and all(row.labels == [row.prediction] for row in rows)
    assert max(shuffle_reads) < 8000 / 2
