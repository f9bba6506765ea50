from feedbackforge.sources import exports as E

EDGE = 'rating,review_text,store\r\n5,"a ""q"", b\nline2",x\r\n4,NA,y\n3,,z\n2,"",w\n1,"  pad\\ ",v\n'


def _files(spark, rows):
    return spark.createDataFrame(
        [(i, f"f{i}.csv", "p", None, text) for i, text in rows],
        "export_id long, file_name string, partner string, received_at timestamp_ntz, csv_text string",
    )


def test_edge_file(spark):
    rows = E.parse_export_rows(_files(spark, [(1, EDGE)])).orderBy("record_no").collect()
    assert [r.record_no for r in rows] == [1, 2, 3, 4, 5]
    assert [r.review_id for r in rows] == [1, 2, 3, 4, 5]
    assert rows[0].review_text == 'a "q", b\nline2'
    assert [r.review_text for r in rows[1:4]] == [None, None, None]
    assert rows[4].review_text == "  pad\\ "
    assert [r.rating for r in rows] == [5.0, 4.0, 3.0, 2.0, 1.0]
    assert rows[0].extra[0].name == "store" and rows[0].extra[0].value == "x"


def test_binding_by_name_and_quarantine(spark):
    files = _files(spark, [
        (1, "review_text,review_id,created_at\nok,R-1,2024-01-02T03:04:05\nfine,12,01/02/2024\n"),
        (2, "review_id,comment\n1,hi\n"),
        (3, "review_id,review_text\n"),
        (4, ""),
        (5, "Review_Text\nx\n"),
    ])
    rows = E.ingest_partner_exports(files).orderBy("export_id", "record_no").collect()
    assert [(r.export_id, r.record_no, r.review_id, r.review_text) for r in rows] == [(1, 1, None, "ok"), (1, 2, 12, "fine")]
    assert str(rows[0].created_at) == "2024-01-02 03:04:05" and rows[1].created_at is None
    reasons = {r.export_id: r.reason for r in E.quarantine_export_files(files).collect()}
    assert reasons == {2: "missing review_text", 3: "no records", 4: "missing review_text", 5: "missing review_text"}
