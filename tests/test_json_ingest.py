"""Posted bodies are either accepted with coerced values or rejected with a reason."""

from shelfstream.sources.json_ingest import parse_posts

# Bodies made up for the test, covering each coercion and each reject reason.
BODIES = [
    (1, '{"id":"a","shopId":1,"productId":1,"quantity":2,"price":9.5}', ("a", 1, 1, 2, 9.5), None),
    (2, '{"id":"b","extra":true}', ("b", 0, 0, 0, 0.0), None),
    (3, '{"id":"c","quantity":"3"}', ("c", 0, 0, 3, 0.0), None),
    (4, '{"id":"d","quantity":2.7}', ("d", 0, 0, 2, 0.0), None),
    (5, '{"id":"e","quantity":3000000000}', None, "out_of_range"),
    (6, '{"shopId":1}', None, "missing_id"),
    (7, '{bad', None, "malformed"),
    (8, '', None, "malformed"),
    (9, None, None, "malformed"),
    (10, '[1,2]', None, "not_object"),
    (11, '{"id":null,"shopId":1}', None, "missing_id"),
    (12, '{"id":12345,"quantity":-2}', ("12345", 0, 0, -2, 0.0), None),
    (13, '{"id":"f","quantity":"two"}', None, "bad_number"),
    (14, '{"id":"g","quantity":"3.5"}', None, "bad_number"),
    (15, '{"id":"h","price":"3.5","shopId":"-7"}', ("h", -7, 0, 0, 3.5), None),
    (16, '{"id":"i","quantity":-2.9,"price":null}', ("i", 0, 0, -2, 0.0), None),
    (17, '{"id":"j","quantity":""}', None, "bad_number"),
    (18, '{"id":"k","shopId":99999999999999999999}', None, "out_of_range"),
    (19, '{"id":"l","quantity":"99999999999","shopId":true}', None, "bad_number"),
    (20, '  {"ID":"x","id":"ünï"}\n', ("ünï", 0, 0, 0, 0.0), None),
    (21, 'id=1&shopId=2', None, "malformed"),
    (22, 'null', None, "not_object"),
    (23, '{"id":1.5}', None, "missing_id"),
    (24, '{"id":"a"} garbage', None, "malformed"),
    (25, '{"id":"a"}{"id":"b"}', None, "malformed"),
    (26, '{"id":"a"},{"id":"b"}', None, "malformed"),
    (27, '{"id":"a"}]', None, "malformed"),
    (28, '{"id":"m","price":1e400}', None, "bad_number"),
    (29, '{"id":"m","price":"1e400"}', None, "bad_number"),
    (30, '{"id":"n","quantity":"3\\n"}', None, "bad_number"),
]


def test_bodies(spark):
    df = spark.createDataFrame([(s, b) for s, b, _, _ in BODIES], "seq long, body string")
    out = {r.seq: r for r in parse_posts(df).collect()}
    assert len(out) == len(BODIES)
    for seq, _, values, reason in BODIES:
        r = out[seq]
        assert r.reason == reason, (seq, r.reason, reason)
        if values is not None:
            assert (r.id, r.shop_id, r.product_id, r.quantity, r.price) == values, seq


def test_every_body_accepted_or_rejected(spark, data_root):
    import os

    from shelfstream.plans import ingest
    for sample in ("sf0.001", "odd"):
        folder = os.path.join(data_root, sample)
        acc = {r.seq for r in ingest.json_sale_ingest(spark, folder).select("seq").collect()}
        rej = {r.seq for r in ingest.json_ingest_rejects(spark, folder).select("seq").collect()}
        everything = {r.seq for r in spark.read.parquet(os.path.join(folder, "txn_posts.parquet")).collect()}
        assert not (acc & rej)
        assert acc | rej == everything
