"""The sentiment classifier: held-out accuracy and scoring laws."""

from pyspark.sql import functions as F

from chatlens.operators import classifier
from chatlens.sources.tables import read_table


def test_held_out_accuracy_and_scoring(spark, data_root, scratch):
    base = f"{data_root}/sf0.1"
    labels = read_table(spark, base, "sentiment_labels")
    source = read_table(spark, base, "chat_messages")
    preds, model = classifier.train_and_evaluate(labels, source, model_path=f"{scratch}/model")
    acc = preds.agg(F.avg((F.col("label") == F.col("predicted")).cast("double"))).first()[0]
    assert acc >= 0.75
    from pyspark.ml import PipelineModel

    reloaded = PipelineModel.load(f"{scratch}/model")
    rows = read_table(spark, base, "bucketed_messages").limit(2000)
    scored = classifier.score_messages(reloaded, rows).join(rows.select("room_id", "bucket_id", "message_id",
                                                                        "content"),
                                                            ["room_id", "bucket_id", "message_id"])
    per_content = scored.groupBy(F.coalesce("content", F.lit(""))).agg(F.count_distinct("predicted").alias("k"))
    assert per_content.filter("k > 1").count() == 0
    assert set(r.predicted for r in scored.select("predicted").distinct().collect()) <= {
        "negative", "neutral", "positive"}
