"""The URL filter's features and its accuracy on hosts that it hasn't seen. All addresses are made up."""

from pyspark.sql import functions as F

from wardstat.llm import urls


def brute_ngrams(text, mark):
    edged = f"^{text}$"
    return [mark + edged[at:at + n] for n in urls.NGRAMS for at in range(max(1, len(edged) - n + 1))]


def test_ngrams_equal_a_plain_loop(spark):
    texts = ["poker", "", "a", "ab", "www.überall.example.org"]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    got = {r.text: r.ngrams for r in df.select("text", urls._ngrams(F.col("text"), "h").alias("ngrams")).collect()}
    assert got == {text: brute_ngrams(text, "h") for text in texts}


def test_unseen_hosts_are_judged_rightly(spark):
    labelled = urls.shipped_labels(spark).withColumn("host", urls.host_of(F.col("url")))
    held_out = F.crc32("host") % 4 == 0
    model = urls.train_url_model(labelled.where(~held_out))
    judged = urls.judge_urls(labelled.where(held_out), model)
    right = {r.blocked: r.share for r in judged.groupBy("blocked").agg(
        F.avg((F.col("verdict") == F.when(F.col("blocked") == 1, "block").otherwise("allow")).cast("int")).alias("share")).collect()}
    assert right[0] >= 0.97 and right[1] >= 0.93


def test_an_empty_table_of_urls_gives_no_rows(spark):
    model = urls.train_url_model(urls.shipped_labels(spark))
    assert urls.judge_urls(spark.createDataFrame([], "url string, _features int"), model).columns == [
        "url", "_features", "host", "path", "rule", "verdict", "blocked_score"]
