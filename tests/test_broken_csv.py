"""Dataset CSV files with broken records load what is good and quarantine the rest. All records are made up."""

from trackframe import schemas
from trackframe.plans import admin

GOOD = '1,"a ""b"", c\nd",x,y,100,5,true,0.5,0.25,1,-3.5,0,0.1,0.2,0.3,0.4,0.9,120.5,4,pop'


def test_good_records_load_and_others_are_reported(spark, tmp_path):
    records = [GOOD, "2,short", GOOD.replace("1,", "3,", 1) + ",more", GOOD.replace("1,", "4,", 1).replace("100", "n/a"), '5, spaced ,""' + "," * 17]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text("\n".join([",".join(schemas.DATASET.names), *records]) + "\n")
    found = admin.load_dataset_csv(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    name = 'a "b", c\nd'
    assert sorted(map(tuple, found.collect())) == [("1", name, "ok"), ("2", "short", "wrong_length"), ("3", name, "wrong_length"), ("4", name, "bad_value"), ("5", " spaced ", "ok")]
    loaded = {r.track_id: r for r in spark.read.parquet(str(tmp_path / "out" / "dataset.parquet")).collect()}
    assert (loaded["1"].duration_ms, loaded["1"].explicit, loaded["1"].tempo, loaded["1"].track_genre) == (100, True, 120.5, "pop") and loaded["5"].artists is None
    bad = {r.status + r.record[:2] for r in spark.read.parquet(str(tmp_path / "out" / "quarantine.parquet")).collect()}
    assert bad == {"wrong_length2,", "wrong_length3,", "bad_value4,"}
