"""Threads of invented chat messages."""

from farebox.llm.quotations import link_quotations

SCHEMA = "conv_id long, turn long, role string, text string, thread string"


def linked(spark, rows):
    found = link_quotations(spark.createDataFrame([(*row, "other") for row in rows], SCHEMA)).collect()
    return sorted(((r.conv_id, r.turn, r.thread, r.depth, r.reply_to, r.text) for r in found), key=str)


def test_quotes_link_messages_and_are_removed(spark):
    # Made-up chat turns.
    rows = [
        (1, 0, "a", "Hello there"),
        (1, 1, "b", "A wrote:\n> hello  there\nHi"),
        (1, 2, "a", "> Hi\n> > hello there\r\nBye"),
        (1, 3, "c", "New topic"),
        (1, 4, "b", ">Hello there\nAgain"),
        (2, 0, "b", "> Hello there\nSame words, other conversation"),
    ]
    assert linked(spark, rows) == [
        (1, 0, 0, 0, None, "Hello there"),
        (1, 1, 0, 1, 0, "Hi"),
        (1, 2, 0, 2, 1, "Bye"),
        (1, 3, 3, 0, None, "New topic"),
        (1, 4, 0, 1, 0, "Again"),
        (2, 0, 0, 0, None, "Same words, other conversation"),
    ]


def test_reply_to_a_missing_message_joins_its_ancestor(spark):
    # Made-up chat turns.
    rows = [(1, 0, "a", "First"), (1, 2, "a", "> lost answer\n>> First\nThird")]
    assert linked(spark, rows) == [(1, 0, 0, 0, None, "First"), (1, 2, 0, 1, 0, "Third")]


def test_repeated_lines_link_to_their_latest_writer(spark):
    # Made-up chat turns.
    rows = [
        (1, 0, "a", "Yes"),
        (1, 3, "b", "Report is ready\nThanks"),
        (1, 4, "a", "Yes"),
        (1, 5, "b", "> Yes\nGood"),
        (1, 6, "a", "Thanks"),
        (1, 7, "c", "> Report is ready\n> Thanks\nSeen"),
        (1, 8, "c", "> Report is ready\n> Good\nBoth"),
    ]
    assert {r[1]: r[4] for r in linked(spark, rows)} == {0: None, 3: None, 4: None, 5: 4, 6: None, 7: 3, 8: 5}


def test_long_chain_has_one_thread(spark):
    # Made-up chat turns.
    rows = [(7, n, "a", f"> line {n - 1}\nline {n}") for n in range(40)]
    assert sorted((r[1], r[2], r[3]) for r in linked(spark, rows)) == [(n, 0, n) for n in range(40)]


def test_odd_rows(spark):
    # Made-up chat turns.
    rows = [
        (1, None, None, "> x\ny"),
        (1, 0, None, None),
        (1, 1, "a", "x"),
        (1, 1, "a", "x"),
        (1, 2, "a", ">" * 100_000 + "x\n" + "long " * 50_000),
        (None, 3, "a", "> x"),
    ]
    found = linked(spark, rows)
    assert len(found) == 6
    assert [r[:5] for r in found if r[1] == 2] == [(1, 2, 1, 1, 1)]
    assert all(r[4] is None for r in found if r[1] != 2)
    assert linked(spark, []) == []
