"""Secrets of any length and syntax, in parts, and by fixed patterns. All credentials here are made up."""

import hashlib
import random
import string
import time

from velostat.llm import secret_scan

PICK = random.Random(4)


def generated(length):
    return "".join(PICK.choices(string.ascii_letters + string.digits, k=length))


def redacted(text):
    return secret_scan._redact([text])[0]


def test_long_and_joined_literals_are_redacted_whole():
    long, first, second = generated(1600), generated(20), generated(20)
    assert redacted(f'private_key = "{long}"') == 'private_key = "[redacted]"'
    assert redacted(f"passphrase: {long}") == "passphrase: [redacted]"
    assert redacted(f"credentials = {first}+{second}==\n") == "credentials = [redacted]\n"
    assert redacted(f'passphrase = "{first}" + "{second}"') == 'passphrase = "[redacted]" + "[redacted]"'
    assert redacted(f'a = "{first}"\npassphrase = a + other + "{second}"') == (
        'a = "[redacted]"\npassphrase = a + other + "[redacted]"')


def test_generated_values_of_keys_are_secrets():
    for name in ("encryption_key", "signing_key", "stripeKey"):
        assert redacted(f'{name} = "sk_live_{generated(24)}"') == f'{name} = "[redacted]"'
    harmless = ('cache_key = "user_profile_settings_v2"\nsort_key: "created_at_2024-05-01"\n'
                'key = "getUserProfileByName2"\nprimary_key = customer_id_01\n')
    assert redacted(harmless) == harmless


def test_literals_in_every_syntax_are_redacted_whole():
    a, b = generated(24), generated(24)
    lines = [generated(64) for _ in range(3)]
    key = "\n".join(["-----BEGIN PRIVATE KEY-----", *lines, "-----END PRIVATE KEY-----"])
    texts = [
        f'password = "{a}\\"{b}"',
        '{"private_key": "' + key.replace("\n", "\\n") + '"}',
        f'passphrase = """\n{a}\n{b}"""',
        f"passphrase: |\n  {a}\n  {b}\nuser: someone",
        f'passphrase = ("{a}"  # the first half\n              "{b}")',
        f'passphrase = "{a}" \\\n    "{b}"',
        f"<passphrase>{a}</passphrase>",
        f'<wsse:Password Type="text">\n{a}\n</wsse:Password>',
        f'client.set_password("{a}")',
        f'set_password(user, "{a}")',
        f"postgres://someone:{a}@db.example/main",
        f'url = "postgres://someone:{a}@db.example/main"',
        f'connect("Server=db;Pwd={a};Database=main")',
        f'body = "{{\\"passphrase\\": \\"{a}\\"}}"',
        f'a 5" pipe, passphrase="{a}"',
        f"don't tell: passphrase='{a}'",
        key,
    ]
    for text in texts:
        clean = redacted(text)
        assert secret_scan.REDACTED in clean, text
        assert not any(part in clean for part in (a, b, *lines)), (text, clean)
    assert redacted(texts[3]).endswith("\nuser: someone")


def test_texts_about_secrets_stay():
    # Made-up sentences and code without any credential.
    for text in ('get_token("user_profile_settings_2")', 'password = "please enter it twice, 8 to 20 characters"',
                 "<password>${DB_PASSWORD_1}</password>", "token (see page 12-14)", 'secret: |\n\nnext: "line_2_of_3"',
                 "https://example.com:8080/users/a@b", 'create_token(user="someone_else_42")', '"', "'''", '"""a',
                 "password=", ""):
        assert redacted(text) == text


def plain_search(text):
    """The three fixed patterns, character by character."""
    found, word = [], string.ascii_letters + string.digits + "+/_.=-"

    def run(at, characters):
        while at < len(text) and text[at] in characters:
            at += 1
        return at

    at = 0
    while at < len(text):
        end = start = at
        for name in ("password", "passwd", "secret", "token", "api_key", "apikey"):
            if text[at:at + len(name)].lower() == name:
                start = at + len(name)
                start += text[start:start + 1] in ("'", '"')
                start = run(start, " ")
                if text[start:start + 1] in (":", "="):
                    start = run(start + 1, " ")
                    start += text[start:start + 1] in ("'", '"')
                    end = run(start, word)
                    break
                start = at
        if end > start > at:
            found += [(at, 0, end)] if end - start >= 12 else []
        at = end if end > start > at else at + 1
    for kind, begin, characters, least in ((1, "AKIA", string.ascii_uppercase + string.digits, 18),
                                           (2, "", "0123456789abcdef", 16)):
        at = 0
        while at < len(text):
            end = run(at + len(begin), characters) if text.startswith(begin, at) else at
            found += [(at, kind, end)] if end - at >= least else []
            at = end if end > at + len(begin) else at + 1
    return sorted(found)


def test_fixed_patterns_equal_a_plain_search(spark):
    pieces = ["password", "PassWd", "secret", "token", "api_key", "ApiKey", "'", '"', " ", "  ", ":", "=", "\n", "é", "AKIA",
              "ABCDEFGH12345678", "deadbeef", "0123456789", "x-y_z.+/", "ſecret"]
    texts = [None, "", *("".join(PICK.choices(pieces, k=PICK.randrange(30))) for _ in range(3000))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in secret_scan.with_secrets(docs).collect():
        want = plain_search(row["text"] or "")
        base = ",".join(f"{secret_scan.KINDS[kind]}:{start}:{end}" for start, kind, end in want)
        got = row["secrets"]
        assert got["base_sha256"] == hashlib.sha256(base.encode()).hexdigest(), row["text"]
        assert [got["n_assign"], got["n_access"], got["n_hex"]] == [sum(k == kind for _, k, _ in want) for kind in range(3)]
        assert len(got["spans"].split(",")) == len(want) + got["n_named"] or not got["spans"]
    assert secret_scan.with_secrets(docs.where("false")).count() == 0


def test_time_grows_with_the_text_only():
    began = time.process_time()
    for text in ("token=" * 50_000, "a:" * 100_000, 'pwd = pwd + "x9"\n' * 20_000, "a = 'x1'\n" + "a = a + a\n" * 3000,
                 '"' + '\\"' * 100_000, '"' * 99_999, "<a" * 100_000, "token(" * 50_000, "<pwd>" + "a " * 100_000,
                 "".join(" " * i + "pwd: |\n" for i in range(700)), "://a:" * 50_000,
                 "deadbeefdeadbeef pwd=x1-y2-z3-w4 " * 10_000):
        secret_scan.find(text)
    assert time.process_time() - began < 20
