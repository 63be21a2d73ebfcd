from lendscope.operators import features


def test_split_sends_half_loans_up(spark):
    rows = [(s, i, i % 2) for s in ("base", "rate_shock") for i in range(180)]
    out = features.stratified_split(spark.createDataFrame(rows, "scenario_name string, loan_id long, treated int"))
    counts = {(r[0], r[1]): r[2] for r in out.where("split = 'test'").groupBy("scenario_name", "treated").count().collect()}
    assert counts == {("base", 0): 32, ("base", 1): 32, ("rate_shock", 0): 32, ("rate_shock", 1): 32}
