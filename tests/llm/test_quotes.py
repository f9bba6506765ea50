"""Conversations from quoted replies. All messages are made up for the tests."""

from feedbackforge.llm.quotes import link_quotes

MESSAGES = [
    (1, 10, "The pump in hall two makes a loud noise.\n\nCan you look at it today?"),
    (2, 20, "> The pump in hall two makes a\n> loud noise.\nYes, after lunch. I need the small ladder."),
    (3, 30, "On Monday, Ann wrote:\n> Yes, after lunch. I need\n> the small ladder.\n> > THE PUMP in hall two makes a loud noise.\n\nThe ladder is in the garage now."),
    (4, 40, ">> Yes, after lunch. I need the small ladder.\n> a message that nobody has ever seen\nThanks to you both!"),
    (5, 50, "An unrelated message without quotes"),
    (6, 5, "> An unrelated message without quotes\nThis was sent before what it quotes."),
    (7, 60, None),
    (8, 70, ""),
    (None, 80, "> The pump in hall two makes a loud noise.\nno id"),
    (2, 20, "> The pump in hall two makes a\n> loud noise.\nYes, after lunch. I need the small ladder."),
    (9, 90, ">" * 300 + " deep\n> yes\nshort quotes are only removed"),
]


def test_threads(spark):
    table = spark.createDataFrame([(*row, "x") for row in MESSAGES], "message_id long, sent_at long, text string, part string")
    rows = link_quotes(table).collect()
    assert len(rows) == len(MESSAGES)
    found = {x.message_id: (x.conversation_id, x.parent_id, x.depth, x.text) for x in rows}
    assert found[1] == (1, None, 0, "The pump in hall two makes a loud noise.\n\nCan you look at it today?")
    assert found[2] == (1, 1, 1, "Yes, after lunch. I need the small ladder.")
    assert found[3] == (1, 2, 2, "The ladder is in the garage now.")
    assert found[4] == (1, 2, 2, "Thanks to you both!")
    assert found[6][:3] == (6, None, 0)
    assert found[7] == (7, None, 0, "") and found[8][3] == ""
    assert found[None][:3] == (None, None, 0)
    assert found[9] == (9, None, 0, "short quotes are only removed")
    assert [x.message_id for x in sorted(rows, key=lambda x: x.position) if x.conversation_id == 1] == [1, 2, 2, 3, 4]


def test_long_thread(spark):
    said = [f"message number {n} says something of its own" for n in range(40)]
    rows = [(n, n, text if not n else f"{text}\n> {said[n - 1]}") for n, text in enumerate(said)]
    found = link_quotes(spark.createDataFrame(rows, "message_id int, sent_at int, text string")).collect()
    assert sorted((x.conversation_id, x.position, x.message_id, x.depth, x.text) for x in found) == [(0, n, n, n, text) for n, text in enumerate(said)]


def test_common_openings_keep_conversations_apart(spark):
    opening = "Hello, I have a question about my order."
    rows = [(10 * n + turn, text) for n in range(30) for turn, text in enumerate([opening, f"> {opening}\nWhich order is it?"])]
    found = link_quotes(spark.createDataFrame(rows, "message_id int, text string").selectExpr("*", "message_id as sent_at")).collect()
    assert {(x.message_id, x.conversation_id) for x in found} == {(10 * n + turn, 10 * n) for n in range(30) for turn in (0, 1)}


def test_repeated_ids_make_no_circle(spark):
    one, two = "the first message says this", "the second message says that"
    rows = [(1, 1, one), (2, 2, f"> {one}\n{two}"), (1, 3, f"> {two}\n{one}"), (2, 4, f"> {two}\nonce more")]
    found = link_quotes(spark.createDataFrame(rows, "message_id int, sent_at int, text string")).collect()
    assert len(found) == 4 and {x.conversation_id for x in found} == {1}


def test_short_answers_belong_to_what_they_answer(spark):
    """Two conversations with the same short answer, and replies that quote only short paragraphs."""
    rows = [
        (1, "Shall I bring the tall ladder tomorrow?"),
        (2, "> Shall I bring the tall ladder tomorrow?\nYes, please."),
        (3, "Do you want the report as a printed copy?"),
        (4, "> Do you want the report as a printed copy?\nYes, please."),
        (5, "> Yes, please.\n>> Shall I bring the tall ladder tomorrow?\nIt is in the car."),
        (6, "> YES,\n> please\n>> Do you want the report as a printed copy?\nIt is on your desk."),
        (7, "> Yes, please.\nTwo messages wrote this, so nobody knows which is meant."),
        (8, "Coffee at noon?"),
        (9, "> Coffee at noon?\nGladly."),
        (10, "> Gladly.\nSee you there."),
    ]
    found = link_quotes(spark.createDataFrame(rows, "message_id int, text string").selectExpr("*", "message_id as sent_at")).collect()
    assert {x.message_id: x.parent_id for x in found} == {1: None, 2: 1, 3: None, 4: 3, 5: 2, 6: 4, 7: None, 8: None, 9: 8, 10: 9}


def test_empty_table(spark):
    assert link_quotes(spark.createDataFrame([], "message_id int, sent_at int, text string")).count() == 0
