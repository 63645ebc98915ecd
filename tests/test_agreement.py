"""A dictionary checked against the model, worked by hand."""

from driftkit.operators.validation import agreement_with_model


def test_agreement_with_model(spark):
    model = spark.createDataFrame(
        [
            (1, 44, "Cust", 10, 0, 0), (2, 44, "Vend", 20, 0, 0), (3, 44, "Item", 30, 0, 0), (4, 44, "Bare", 40, 0, 0),
            (11, 42, "Name", 1, 1, 10), (12, 42, "City", 2, 1, 10), (13, 42, "Zip", 3, 1, 10), (14, 42, "Tag", 4, 1, 10),
            (21, 42, "Name", 1, 2, 20), (31, 42, "Name", 1, 3, 30), (51, 7, "Other", 1, 1, 10),
        ],
        "element_handle long, element_type int, name string, model_id long, parent_handle long, parent_id long",
    )
    dictionary = spark.createDataFrame(
        [
            (1, 10, 0, 0, "CUST ", "CUST"), (2, 99, 0, 0, "CUST", "CUST1"), (3, 21, 0, 0, "VEND", "VEND"), (4, 40, 0, 0, "bare", "BARE"),
            (5, 10, 1, 1, "NAME", "NAME"), (6, 10, 9, 1, "NAME", "NAME9"),  # one of two has the model's ID
            (7, 10, 8, None, "CITY", "CITY"),  # another ID
            (8, 10, 3, 2, "ZIP", "ZIP2_"),  # only a later array element
            (9, 21, 1, 1, "NAME", "NAME"),  # its table doesn't match
        ],
        "rec_id long, table_id long, field_id long, array_idx int, name string, sql_name string",
    )
    assert sorted(tuple(r) for r in agreement_with_model(dictionary, model).collect()) == [
        (1, "Cust", 10, "matched", 4, 1, 1, 2),
        (2, "Vend", 20, "mismatched", 1, 0, 0, 1),
        (3, "Item", 30, "missing", 1, 0, 0, 1),
        (4, "Bare", 40, "matched", 0, 0, 0, 0),
    ]
