"""Document collections read without a declared schema."""

from logloom.sinks.documents import load_collection, save_collection


def test_the_schema_of_a_collection_is_inferred_from_all_its_documents(spark, scratch):
    first = spark.createDataFrame([("a", 1, None), ("ü中", None, [1.5])], "_id string, visits long, place array<double>")
    second = spark.createDataFrame([("b", "new")], "_id string, label string")  # documents with a field of their own
    save_collection(first, f"{scratch}/visits")
    save_collection(second, f"{scratch}/visits", mode="append")
    found = load_collection(spark, f"{scratch}/visits")
    assert dict(found.dtypes) == {"_id": "string", "visits": "bigint", "place": "array<double>", "label": "string"}
    rows = {r["_id"]: (r["visits"], r["place"], r["label"]) for r in found.collect()}
    assert rows == {"a": (1, None, None), "ü中": (None, [1.5], None), "b": (None, None, "new")}
