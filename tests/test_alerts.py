from pyspark.sql import functions as F

from signalfold.operators import forecast


def test_forecast_band_examples(spark):
    df = spark.createDataFrame([(50.0, 5.0), (5.0, 5.0), (50.0, 0.0)], "f double, s double")
    band = forecast.forecast_band(F.col("f"), F.col("s"))
    got = df.select(*[v.alias(k) for k, v in band.items()]).collect()
    assert [round(r.lower_bound, 4) for r in got] == [40.2, 0.0, 50.0]
    assert [round(r.upper_bound, 4) for r in got] == [59.8, 14.8, 50.0]
    assert [round(r.exceeds_threshold_prob, 4) for r in got] == [0.5, 0.3378, 0.5]
