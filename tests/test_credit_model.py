"""The default model: fit on odd ids, measured on the held-out even ids."""

from __future__ import annotations

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from quipu.plans import credit, credit_model
from tests.conftest import MEDIUM, ODD


@pytest.mark.parametrize("data_dir", [MEDIUM, ODD], ids=["sf0.01", "odd"])
def test_held_out_quality(spark, data_dir):
    scored = credit_model.default_model(spark, data_dir)
    rows = credit.credit_rows(spark, data_dir)
    assert scored.count() == rows.where(F.col("ID").isNotNull()).count()
    assert scored.where((F.col("p_default") < 0) | (F.col("p_default") > 1) | F.col("p_default").isNull()).count() == 0
    held_out = (
        scored.join(rows.select("file_name", "line_no", "DEFAULT"), ["file_name", "line_no"])
        .where(F.col("DEFAULT").isin("0", "1") & (F.col("ID") % 2 == 0))
        .withColumn("label", (F.col("DEFAULT") == "1").cast("double"))
    )
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_default", labelCol="label").evaluate(held_out)
    stats = held_out.agg(F.avg("p_default"), F.avg("label")).first()
    assert auc >= 0.62, auc
    assert abs(stats[0] - stats[1]) <= 0.03, stats


def _exact_auc(scores_labels):
    """Probability that a bad outranks a good, ties half (brute force)."""
    bads = [s for s, y in scores_labels if y == 1.0]
    goods = [s for s, y in scores_labels if y == 0.0]
    if not bads or not goods:
        return None
    wins = sum((b > g) + 0.5 * (b == g) for b in bads for g in goods)
    return wins / (len(bads) * len(goods))


def test_quality_by_segment_matches_brute_force(spark):
    held_out = (
        credit_model.scored_rows(spark, ODD)
        .where(F.col("label").isNotNull() & (F.col("ID") % 2 == 0))
        .select("NIVEL_EDUCATIVO", "p_default", "label")
        .collect()
    )
    groups = {}
    for r in held_out:
        groups.setdefault(r.NIVEL_EDUCATIVO, []).append((r.p_default, r.label))
    out = {r.NIVEL_EDUCATIVO: r for r in credit_model.model_quality_by_segment(spark, ODD).collect()}
    assert set(out) == set(groups)
    for level, pairs in groups.items():
        row = out[level]
        assert row.clientes == len(pairs)
        assert row.defaults == sum(1 for _, y in pairs if y == 1.0)
        assert row.p_media == pytest.approx(sum(p for p, _ in pairs) / len(pairs))
        exact = _exact_auc(pairs)
        if exact is None:
            assert row.auc is None
        else:
            assert row.auc == pytest.approx(exact, abs=2e-3)


def test_fits_when_a_numeric_feature_is_never_known(spark):
    from pyspark.sql.types import StructType

    from quipu.sources.delimited import CREDIT_SCHEMA

    schema = StructType([f for f in CREDIT_SCHEMA.fields if f.name != "ID_1"])
    # Made-up customers for the test; sex and work experience are never known.
    rows = []
    for i in range(200):
        rows.append(
            (i, ["TECNICO", None][i % 2], None, "DEPENDIENTE", None, "SOLTERO", 20 + i % 40, i % 6, "1",
             str(int(i % 7 == 0)), 0.1, 0.2, 0.3, 0.4, 0.5, (i % 10) / 10, 1.0)
        )
    df = spark.createDataFrame(rows, schema)
    model = credit_model.default_pipeline().fit(credit_model.feature_frame(df).where("label IS NOT NULL"))
    scored = model.transform(credit_model.feature_frame(df))
    assert scored.where("probability IS NULL").count() == 0


def test_negative_odd_ids_are_trained_on(spark, monkeypatch):
    rows = credit.credit_rows(spark, MEDIUM).withColumn("ID", -F.col("ID"))
    monkeypatch.setattr(credit_model, "credit_rows", lambda spark, data_dir: rows)
    assert credit_model.scored_rows(spark, MEDIUM).where("p_default IS NULL").isEmpty()
