import datetime as dt
from tessella.streaming.incremental import incremental_customer_load

# Made-up people and addresses for the test; none of them is real.
DELIVERED = [
    ("f1.csv", 1, "Ann", "O'Brien", " ANN@EXAMPLE.ORG ", "41.40", "-75.66"),
    ("f1.csv", 1, "Ann", "O'Brien", " ANN@EXAMPLE.ORG ", "41.40", "-75.66"),
    ("f1.csv", 2, "Bo", "Known", "bo@example.org", "41.40", "-75.66"),
    ("f1.csv", 3, "Cy", "Nokey", None, "41.40", "-75.66"),
    ("f1.csv", 4, "Di", "Bad", "di@example.org", "41,40", "-75.66"),
    ("f1.csv", 5, "Ed", "Far", "ed@example.org", "10.0", "10.0"),
    ("f1.csv", 6, "Ann", "Again", "ann@example.org", " 41.41 ", "-75.67"),
]
KNOWN = [("Bo", "Known", "BO@example.org", 41.0, -75.0), ("Bo", "Known", "bo@example.org", 41.0, -75.0)]


def _write(spark, tmp_path):
    ts = dt.datetime(2025, 1, 1, 8, 0, 0)
    d = spark.createDataFrame([r + (ts,) for r in DELIVERED],
                              "file_name string, line_no long, first_name string, last_name string, email string, "
                              "lat string, long string, received_at timestamp")
    k = spark.createDataFrame(KNOWN, "first_name string, last_name string, email string, lat double, long double")
    d.write.parquet(str(tmp_path / "customer_deliveries.parquet"))
    k.write.parquet(str(tmp_path / "known_customers.parquet"))
    return str(tmp_path)


def test_small_files_are_loaded_in_few_batches(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    for i in range(6):  # made-up customers
        (landing / f"{i}.csv").write_text(f"line_no,first_name,last_name,email,lat,long\n1,A,B,new{i}@example.com,50,10\n2,A,B,old@example.com,50,10\n")
    known = spark.createDataFrame([("A", "B", "old@example.com", 50.0, 10.0)], "first_name string, last_name string, email string, lat double, long double")
    loaded = incremental_customer_load(spark, str(landing), known, str(tmp_path / "out"), str(tmp_path / "progress"), max_bytes_per_trigger=10**6)
    assert sorted(r.email for r in loaded.collect()) == [f"new{i}@example.com" for i in range(6)]
    assert len(list((tmp_path / "out" / "accepted").glob("batch_id=*"))) == 1
