import datetime as dt
import os
from pathlib import Path

from pyspark.sql import functions as F

from strata.sources.csv_lines import parse_lines, read_lines
from strata.sources.tables import RAW_COLUMNS
from strata.streaming import jobs


def brute_force_split(line):
    """Reference reading of one CSV line: list of fields, or None when malformed."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf = i + 1, []
            while True:
                if j >= n:
                    return None
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    break
                buf.append(line[j])
                j += 1
            fields.append("".join(buf))
            i = j + 1
            if i < n and line[i] != ",":
                return None
        else:
            j = line.find(",", i)
            j = n if j < 0 else j
            text = line[i:j]
            fields.append(text if text != "" else None)
            i = j
        if i >= n:
            return fields
        i += 1
        if i == n:
            fields.append(None)
            return fields


def test_csv_lines_match_brute_force(spark, small_dir, data_root):
    for folder in (small_dir, f"{data_root}/odd"):
        lines = spark.read.parquet(f"{folder}/csv_drops.parquet")
        rows, quarantine = parse_lines(lines, list(RAW_COLUMNS))
        exp_rows, exp_q = [], []
        for r in lines.collect():
            if r["line_number"] <= 1:
                continue
            text = r["line"][:-1] if r["line"].endswith("\r") else r["line"]
            if text == "":
                continue
            f = brute_force_split(text)
            if f is not None and len(f) == 7:
                exp_rows.append((*f, r["source_file"], r["line_number"]))
            else:
                exp_q.append((r["source_file"], r["line_number"], r["line"]))

        def key(t):
            return tuple("\0" if v is None else str(v) for v in t)

        assert sorted(map(tuple, rows.collect()), key=key) == sorted(exp_rows, key=key)
        assert sorted(map(tuple, quarantine.collect()), key=key) == sorted(exp_q, key=key)


def test_csv_lines_are_split_once_and_only_where_well_formed(spark):
    # Made-up lines: a header, a good line, one with too few fields and one with too many.
    lines = [("a.csv", n, line) for n, line in enumerate(["header", '1,"a,""b""",,4,5,6,', "1,2,3,4,5,6", "1,2,3,4,5,6,7,8"], 1)]
    rows, quarantine = parse_lines(spark.createDataFrame(lines, "source_file string, line_number long, line string"), list(RAW_COLUMNS))
    assert [tuple(r) for r in rows.collect()] == [("1", 'a,"b"', None, "4", "5", "6", None, "a.csv", 2)]
    assert [r["line_number"] for r in quarantine.collect()] == [3, 4]
    splits = [df._jdf.queryExecution().optimizedPlan().toString().count("regexp_extract_all") for df in (rows, quarantine)]
    assert splits == [1, 0]


def land(spark, df, folder, groups):
    """Write one Parquet folder per group value, oldest first (file times set in order)."""
    paths = []
    for i, g in enumerate(groups):
        p = f"{folder}/d{i:04d}"
        df.where(F.col("source_file") == g).coalesce(1).write.parquet(p)
        for f in os.listdir(p):
            os.utime(f"{p}/{f}", (1_000_000 + i, 1_000_000 + i))
        paths.append(p)
    return paths


def test_dedupe_stream_resumes_and_matches_batch(spark, small_dir, scratch_dir):
    raw = spark.read.parquet(f"{small_dir}/raw_transactions.parquet")
    deliveries = [r["source_file"] for r in raw.groupBy("source_file").agg(F.min("received_at").alias("t")).orderBy("t").collect()]
    root = f"{scratch_dir}/dedupe-stream"
    staged = land(spark, raw, f"{root}/staged", deliveries)
    landing = f"{root}/landing"
    os.makedirs(landing)
    half = len(staged) // 2 or 1
    for p in staged[:half]:
        os.symlink(p, f"{landing}/{os.path.basename(p)}")
    jobs.run_transaction_dedupe(spark, f"{landing}/*", f"{root}/out", f"{root}/ckpt", 1)
    for p in staged[half:]:
        os.symlink(p, f"{landing}/{os.path.basename(p)}")
    out = jobs.run_transaction_dedupe(spark, f"{landing}/*", f"{root}/out", f"{root}/ckpt", 1)
    again = jobs.run_transaction_dedupe(spark, f"{landing}/*", f"{root}/out", f"{root}/ckpt", 1)
    ids = [r["transaction_id"] for r in out.collect() if r["transaction_id"] is not None]
    assert len(ids) == len(set(ids)) == raw.where("transaction_id IS NOT NULL").select("transaction_id").distinct().count()
    assert out.where("transaction_id IS NULL").count() == raw.where("transaction_id IS NULL").count()
    first = {r["transaction_id"]: r["t"] for r in raw.groupBy("transaction_id").agg(F.min("received_at").alias("t")).collect()}
    assert all(r["received_at"] == first[r["transaction_id"]] for r in out.collect() if r["transaction_id"] is not None)
    assert again.count() == out.count()


def test_late_cutoff_stream_equals_batch_rule(spark, small_dir, scratch_dir):
    raw = spark.read.parquet(f"{small_dir}/raw_transactions.parquet")
    deliveries = [r["source_file"] for r in raw.select("source_file").distinct().orderBy("source_file").collect()]
    root = f"{scratch_dir}/late-stream"
    land(spark, raw, f"{root}/landing", deliveries)
    streamed = jobs.run_late_cutoff_sales(spark, f"{root}/landing/*", f"{root}/out", f"{root}/ckpt", 2)
    batch = jobs.late_cutoff_sales(raw)
    assert sorted(streamed.collect()) == sorted(batch.collect())


def test_late_cutoff_stream_writes_no_state_per_shuffle_partition(spark, scratch_dir):
    root = f"{scratch_dir}/late-totals"
    # Made-up purchases of one day: two in time, in different files, and one too late.
    for day, amount in ((10, "5"), (11, "7"), (20, "9")):
        row = (f"T{day}", "C-1", None, "2024-03-10", amount, "Home", "TRUE", f"{day}.csv", dt.datetime(2024, 3, day, 12, tzinfo=dt.timezone.utc))
        spark.createDataFrame([row], jobs.RAW_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/landing")
        sales = jobs.run_late_cutoff_sales(spark, f"{root}/landing", f"{root}/out", f"{root}/ckpt")
    assert [(r["transactions"], int(r["revenue"]), r["late_rows"]) for r in sales.collect()] == [(2, 12, 1)]
    assert sales.schema["revenue"].dataType.simpleString() == "decimal(38,9)"
    assert not os.path.exists(f"{root}/ckpt/state")


def test_file_ingest_scores_the_silver_rows_it_stored(spark, scratch_dir):
    root = f"{scratch_dir}/file-ingest"
    scored_from = []

    class OneSegment:
        def transform(self, df, output_col):
            scored_from.extend(df.inputFiles())
            return df.withColumn(output_col, F.lit(1).cast("long"))

    # Made-up purchases: the first file has no valid amount, and the last is the second delivered again.
    for day, (name, amount) in enumerate([("a.csv", "none"), ("b.csv", "5"), ("b.csv", "7")], 1):
        row = ("T1", "C-1", None, "2024-03-10", amount, "Home", "TRUE", name, dt.datetime(2024, 4, day, 12))
        spark.createDataFrame([row], jobs.RAW_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/landing")
    gold = jobs.run_file_ingest(spark, f"{root}/landing", f"{root}/out", f"{root}/ckpt", OneSegment(), 1)
    assert [(r["source_file"], int(r["amount"]), r["customer_segment"]) for r in gold.collect()] == [("b.csv", 5, 1)]
    assert scored_from and all("/out/silver/" in f for f in scored_from)


def test_uploaded_csv_files_stream_to_the_rows_of_a_batch(spark, scratch_dir):
    root = Path(f"{scratch_dir}/csv-uploads")
    (root / "landing").mkdir(parents=True)
    # All lines are made up for the test; some are malformed on purpose.
    files = {f"f{i}.csv": ["header", *(f'T{i}-{n},"a ""b""",,2024-01-01,{n},Home,TRUE' for n in range(400)), "", "broken,line"] for i in range(4)}
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        for names in (["f0.csv", "f1.csv"], ["f2.csv", "f3.csv"], []):
            for name in names:
                (root / "landing" / name).write_text("\n".join(files[name]) + "\n")
            streamed = jobs.run_csv_ingest(spark, f"{root}/landing", f"{root}/out", f"{root}/ckpt", 1)
        rows, quarantine = parse_lines(read_lines(spark, f"{root}/landing"), list(RAW_COLUMNS))
        assert sorted(map(str, streamed.collect())) == sorted(map(str, rows.collect()))
        assert streamed.count() == 1600
        assert spark.read.parquet(f"{root}/out/csv_quarantine").count() == quarantine.count() == 4
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
