"""Secrets in texts.  All credentials here are made up for the tests."""

import random

from tillroll.llm.secrets import base_spans, find_secrets, linked_spans


def kinds(text):
    return [(s.kind, text[s.start : s.end]) for s in base_spans(text)]


def test_patterns_that_stand_alone():
    assert kinds('é🙂 API_KEY": "abc12345" x') == [("assign", 'API_KEY": "abc12345')]
    assert kinds("token = short, secret=token=longer99") == [("assign", "secret=token=longer99")]
    assert kinds("AKIAABCDEFGH1234 AKIAABC") == [("access", "AKIAABCDEFGH1234")]
    assert kinds("0123456789abcdef0123456789abcdef 0123456789abcdef0123456789abcde") == [("hex", "0123456789abcdef0123456789abcdef")]
    # The Kelvin sign and the long s are no ASCII letters.
    assert kinds("toKen=abcdefgh12 ſecret=abcdefgh12") == []


def parts(text):
    return [(s.kind, text[s.start : s.end]) for s in linked_spans(text, base_spans(text))]


def test_weak_parts_are_reported_only_together():
    user, key, host = "login: build-bot", "Zk39dLq0PwXv71TtYb", "https://db.example.com/main"
    assert parts(f"{user}\n{key}\n{host}") == [("identifier", user), ("weak_secret", key), ("endpoint", host)]
    assert parts(f"{user}\n{key}") == parts(f"{key} {host}") == parts(f"{user} {host}") == []
    assert parts(f"{user}\n\n{key}\n{host}") == []
    assert parts(f"{user} {key} {'word ' * 80} {host}") == []
    assert parts(f"{user} password={key} {host}") == []


def test_parts_written_as_assignments():
    key_id, key, host = "AKIAABCDEFGH1234", "Zk39dLq0/wXv71TtYb+Rm2", "https://s3.example.com"
    lines = f"AWS_ACCESS_KEY_ID={key_id}\nAWS_SECRET_ACCESS_KEY={key}\nAWS_ENDPOINT_URL={host}\n"
    assert parts(lines) == [("identifier", f"KEY_ID={key_id}"), ("weak_secret", key), ("endpoint", host)]
    assert parts(f"DB_USER=build\nDB_PW={key}\nDB_HOST=db.internal") == [
        ("identifier", "USER=build"), ("weak_secret", key), ("endpoint", "HOST=db.internal")]
    assert parts(f"PGUSER=build\npw={key}\nPGHOST=db.internal")[1] == ("weak_secret", key)
    # An access identifier needs no name.
    assert parts(f"{key_id}\nkey={key}\n{host}") == [("identifier", key_id), ("weak_secret", key), ("endpoint", host)]


def test_a_url_is_the_endpoint_of_its_parameters():
    key = "Zk39dLq0PwXv71TtYb"
    url = f"https://api.example.com/v1?user=build&key={key}"
    assert sorted(parts(url)) == [("endpoint", url), ("identifier", "user=build"), ("weak_secret", key)]
    assert parts(f"user=build https://example.com/{key}") == []


def test_rows_without_text_have_no_findings(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "passwd=abcdefgh")], "secrets long, text string")
    found = find_secrets(docs, output="found").collect()
    assert [[(s.kind, s.start, s.end, s.linked) for s in r.found] for r in found] == [[], [], [("assign", 0, 15, False)]]
    assert find_secrets(docs.limit(0)).collect() == []


def test_links_are_those_of_trying_all_parts():
    pick = random.Random(6)
    for _ in range(300):
        text, placed, scope = "", [], 0
        for _ in range(pick.choice([3, 6, 12])):
            kind, part = pick.choice([
                ("identifier", f"login: bot{pick.randrange(9999):04}"), ("weak_secret", f"Zk39dLq0PwXv71Tt{pick.randrange(99):02}"),
                ("endpoint", f"https://db{pick.randrange(9)}.example.com/x"), (None, "word " * pick.choice([1, 20, 50])), (None, "\n")])
            if kind:
                placed.append((kind, len(text), len(text) + len(part), scope))
            scope += part == "\n"
            text += part + "\n"
        expected = set()
        for _, a, b, scope in (p for p in placed if p[0] == "weak_secret"):
            near = [[(max(a - end, start - b), start, (kind, start, end)) for kind, start, end, at in placed
                     if kind == wanted and at == scope and start >= a - 300 and end <= b + 300] for wanted in ("identifier", "endpoint")]
            if all(near):
                expected |= {("weak_secret", a, b), *(min(found)[2] for found in near)}
        assert {s[:3] for s in linked_spans(text, [])} == expected
