"""The dictionary of categories and rows encoded with it."""

from spendrisk.operators.preprocess import category_dictionary, encode_categories, fit_modes


def test_slots_follow_code_points_and_survive_a_join(spark):
    # Made up: values that sort apart by case, accents and length, ties for the mode, and nulls.
    values = ["b", "B", "é", "z", "", " b", "\U0001f995", "￿", "b", None, "z"]
    df = spark.createDataFrame([(v, "x" if i % 2 else None, None) for i, v in enumerate(values)], "k string, other string, none string").repartition(4)
    modes = fit_modes(df, ["k", "other", "none"])
    dictionary = category_dictionary(df, modes).checkpoint()
    rows = dictionary.where("feature = 'k'").orderBy("slot").collect()
    assert [r.category for r in rows] == sorted({v for v in values if v is not None}) and [r.slot for r in rows] == list(range(1, 9))
    assert [tuple(r) for r in dictionary.where("feature != 'k'").collect()] == [("other", "x", 1, "cat__other_x")]
    slots = {r.category: r.slot for r in rows}
    new = spark.createDataFrame([("é", None, None), ("unseen", "y", "n"), (None, "x", None)], "k string, other string, none string")
    assert {r.k: r.slots for r in encode_categories(new, modes, dictionary).collect()} == {
        "é": [slots["é"], 1, None], "unseen": [None, None, None], None: [slots["b"], 1, None]}
    assert category_dictionary(df.where("false"), fit_modes(df.where("false"), ["k"])).count() == 0
