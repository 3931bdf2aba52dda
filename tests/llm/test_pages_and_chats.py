"""Address filter, archives and chat formatting on small made-up rows."""

import hashlib
import itertools
import math

import pytest

from souqstar.llm import addresses, archives, chat


def test_addresses_are_split_and_ruled():
    assert addresses.split_address("HTTP://Ex.COM/A/b?x#y") == ("ex.com", "/A/b")
    assert addresses.split_address(None) == addresses.split_address("ex.com/a") == ("", "")
    rules = {"com": {"/": "com/"}, "example.com": {"/en/": "example.com/en/"}}
    assert addresses.find_rule("www.example.com", "/en/1", rules) == "example.com/en/"
    assert addresses.find_rule("www.example.com", "/de/1", rules) == "com/"
    assert addresses.find_rule("badexample.org", "/en/1", rules) is None


def test_segmenter_splits_joined_words():
    segmenter = addresses.Segmenter({"free": 50, "bets": 40, "be": 60, "the": 90, "weather": 20})
    assert segmenter["freebets"] == ["free", "bets"]
    assert segmenter["theweather"] == ["the", "weather"]
    assert segmenter["zzqx"] == ["zzqx"]


def test_classifier_learns_words_that_go_with_unwanted_ones(spark):
    # Made-up addresses: "bonus" stands with unwanted words, "garden" does not.
    urls = [f"http://{w}.org/{i}" for i in range(60) for w in ("casinobonus", "bonusbets", "gardenhouse", "greengarden")]
    urls += ["http://bonusbonus.org/", "http://gardengreen.org/", None, "nothing", "http://a.com/x", "http://m.spam.com/"]
    title = "<title>bonus garden house green bonus garden house green</title>"
    rows = [(i, url, title, "x") for i, url in enumerate(urls)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host string")
    verdicts = {row.page_id: row for row in addresses.judge_addresses(pages, {"com/": "allow"}).collect()}
    assert len(verdicts) == len(urls)
    assert [verdicts[i].verdict for i in range(240, 246)] == ["block", "allow", "allow", "allow", "allow", "allow"]
    assert [verdicts[i].verdict for i in range(4)] == ["block", "block", "allow", "allow"]
    assert verdicts[245].rule == "com/" and verdicts[242].host == ""
    assert addresses.judge_addresses(pages.limit(0)).collect() == []


def test_rare_words_count_in_a_table_of_many_words(spark):
    # Made-up addresses: "casino" and "bonus" are rarer than 110,592 other words.
    letters = "abcdefghijklmnopqrstuvwxyzäöüßéèêàçñøåœæłšžčřďťňőűğıþð"[:48]
    fill = ["".join(word) for word in itertools.product(letters, repeat=3)]
    urls = ["http://casinobonus.org/", "http://freebonus.org/", f"http://abc.org/{'/'.join(fill * 2)}"]
    title = f"<title>{' '.join(fill * 3)} free bonus free bonus</title>"
    pages = spark.createDataFrame([(i, url, title if i == 2 else "") for i, url in enumerate(urls)], "page_id long, url string, html string")
    found = {row.page_id: row for row in addresses.judge_addresses(pages, {}).collect()}
    assert found[0].odds > found[1].odds > found[2].odds
    # Hosts have four words: "bonus" is in an unwanted and a wanted one, "free" and "abc" only in wanted ones.
    words = len(fill) + 4
    bad, good = 2 + words, 3 + 2 * len(fill) + words
    weight = lambda b, g: math.log((b + 1) / bad) - math.log((g + 1) / good)
    assert found[1].odds == pytest.approx(math.log(1 / 2) + weight(0, 1) + weight(1, 1))


@pytest.mark.parametrize("min_revisit", [0, 10])
def test_archives_round_trip(spark, tmp_path, min_revisit):
    html = [None, "", "<p>long enough</p>", "<p>é</p>\r\n\r\nWARC/1.1", "<p>long enough</p>", "x" * 300_000, "short", "short"]
    rows = [(i, None if i == 1 else f"http://a.org/{i}\n", text) for i, text in enumerate(html)] + [(7, "http://a.org/7", "short")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    folder = str(tmp_path / "warc")
    captures = archives.read_captures(archives.write_archives(pages, folder, min_revisit), folder).collect()
    found = {int(c.metadata.fields["pageId"]): c for c in captures}
    assert len(captures) == len(html)
    first = {}
    for i, text in enumerate(html):
        payload, response = (text or "").encode(), found[i].response
        stored = first.setdefault(payload, i) if len(payload) >= min_revisit else i
        assert found[i].request.record_id == f"urn:page:{i}:request"
        assert response.payload_digest == archives.payload_digest(payload)
        assert response.payload_bytes == len(payload)
        assert response.type == ("response" if stored == i else "revisit")
        assert response.refers_to == (None if stored == i else f"urn:page:{stored}")
        assert response.payload is None if stored != i else bytes(response.payload) == payload
    empty = archives.write_archives(pages.limit(0), folder + "0")
    assert archives.read_captures(empty, folder + "0").collect() == []


def test_conversations_round_trip(spark, monkeypatch):
    monkeypatch.setattr(chat, "ROWS", 3)  # conversations go on across batches
    marks = ["</turn>", "\\", "### user\n", "\\### a </turn>\n", "###" * 3, "\\\\</turn>\\", "é\n\n", "", None]
    rows = [(c, t, ["user", "assistant", "tool\\n\nx", None][(c + t) % 4], marks[(c * t + t) % 9]) for c in range(12) for t in range(c)]
    rows += [(None, 0, "assistant", "no id"), (None, 1, "user", "x"), (3, 0, "user", "again")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(4)
    made = {row.conv_id: row for row in chat.format_conversations(turns).collect()}
    assert set(made) == {None, *range(1, 12)}
    key = lambda row: (row[1], row[2] or "", row[3] or "")
    for conv_id, row in made.items():
        said = [(r[2] or "", r[3] or "") for r in sorted((r for r in rows if r[0] == conv_id), key=key)]
        assert chat.read_turns(row.formatted) == said
        assert chat.learned_text(row.formatted, row.learned) == "".join(text for role, text in said if role == "assistant")
    digest = chat.formatted_digests(turns).where("conv_id is null").first()
    assert digest.loss_sha256 == hashlib.sha256(b"no id").hexdigest()
    assert chat.format_conversations(turns.limit(0)).collect() == []
