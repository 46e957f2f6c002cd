import base64
import gzip
import re
import time
import urllib.parse
import zlib

from velodeck.llm import main_text, secret_scan, surrogates

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a="</p>";</script></head><body>
<header><h2>Site</h2></header><nav><ul><li><a href="/x">Home</a></li><li>News</li></ul></nav><!-- note -->
<div class="ad">Buy this now, it is very good and very cheap and you need it today.</div>
<article><h1>Head &amp; line</h1><p><b>First  paragraph,
long enough to count as text of an article, with a few more words.<br><p>Short.</p>
<aside>Aside</aside><p>Last &lt;one&gt;</p><div class="comments"><p>A reader says a lot about this article here.</p></div></article>
<form>Your mail</form><footer>&copy; all rights</footer></body></html>"""


def test_main_text_keeps_the_article_alone():
    expected = "Head & line\nFirst paragraph, long enough to count as text of an article, with a few more words.\nShort.\nLast <one>"
    assert main_text.main_text(PAGE) == expected


def test_short_parts_and_pages_with_a_sidebar_stay():
    body = "A paragraph that is long enough to count as the text of an article, with a few more words."
    share = '<ul class="social-share"><li>One</li><li>Two</li><li>Three</li></ul>'
    assert main_text.main_text(f"<article><h1>Head</h1>{share}<p>{body}</p>{share}<p>End.</p></article>") == f"Head\n{body}\nEnd."
    assert main_text.main_text(f"<p>{body}</p>{share}<p>Between.</p>{share}<p>{body}</p>") == f"{body}\nBetween.\n{body}"
    for name in ("content has-sidebar", "no-sidebar"):
        assert main_text.main_text(f'<div class="{name}"><p>{body}</p><div class="site-footer">Foot</div></div>') == body


def test_odd_pages(spark):
    rows = [(1, None), (2, ""), (3, "plain words"), (4, "<p>open <b>tag"), (5, "<nav>only a menu"), (6, "<p>" + "long text " * 5000)]
    found = {r.page_id: r for r in main_text.extract_main_text(spark.createDataFrame(rows, "page_id int, html string")).collect()}
    assert [found[i].text for i in range(1, 6)] == ["", "", "plain words", "open tag", ""]
    assert found[6].n_chars == len("long text " * 5000) - 1


def test_secrets_are_found_in_every_layer():
    # The credentials are made up for the test.
    plain = 'password = "hunter2345"'
    packed = base64.b64encode(gzip.compress(plain.encode())).decode()
    layers = [base64.b64encode(plain.encode()).decode(), packed, urllib.parse.quote(packed, safe=""), "".join(f"\\u{ord(c):04x}" for c in plain)]
    for layer in layers:
        text = f"see {layer} there"
        assert secret_scan.find_secrets(text) == ([], [(4, "assign", 4 + len(layer))]), layer


def test_encoded_secrets_are_found_at_every_place_and_with_the_words_around_them():
    # The credentials are made up for the test.
    layer = base64.b64encode(b'password = "hunter2345"').decode()
    assert secret_scan.find_secrets(f"{layer}\n> {layer}")[1] == [(0, "assign", len(layer)), (len(layer) + 3, "assign", 2 * len(layer) + 3)]
    for text in ('{"token": "abc\\u002bdef12345"}', "x %41 token: abc%2Bdef12345 y"):
        span = (re.search('"?token', text).end() - 5, "assign", text.index("12345") + 5)
        assert secret_scan.find_secrets(text) == ([], [span]), text
    twice = base64.b64encode(f"{layer} {layer}".encode()).decode()
    assert secret_scan.find_secrets(f"a {twice} b {twice}")[1] == [(2, "assign", 2 + len(twice)), (5 + len(twice), "assign", 5 + 2 * len(twice))]


def test_open_secrets():
    text = f"token: abc AKIA{'A' * 16} {'0f' * 12} {'0f' * 11} API_KEY='abcdef' AKIASHORT"
    plain, found = secret_scan.find_secrets(text)
    assert [(kind, text[a:b]) for a, kind, b in plain] == [("access", "AKIA" + "A" * 16), ("hex", "0f" * 12), ("assign", "API_KEY='abcdef")]
    assert found == plain and secret_scan.find_secrets("") == ([], [])


def test_surrogates_keep_kind_and_identity(spark):
    # All persons and numbers are made up for the test.
    texts = [
        "Call +1 (017) 555-7713 or write to ann.34@mail7.example.com.",
        "Again ann.34@mail7.example.com, 132.201.103.247 and 4111 1111 1111 1111!",
        "Mr. John Smith met Frau Keller; Mr. Smith left. 4111111111111111",
        "nothing 12345 here", None, "",
    ]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, n_replaced string")
    found = {r.doc_id: r for r in surrogates.replace_personal_data(docs, "a key").collect()}
    assert [found[i].n_replaced for i in range(6)] == [2, 3, 4, 0, 0, 0]
    assert [found[i].text for i in (3, 4, 5)] == texts[3:]
    assert re.fullmatch(r"Call \+1 \(\d{3}\) \d{3}-\d{4} or write to \w+@[\w.]+\.", found[0].text)
    assert not any(x in "".join(found[i].text for i in range(3)) for x in ("555-7713", "ann.34", "132.201", "1111", "Smith", "Keller"))
    mail = re.search(r"\w+@[\w.]+\w", found[0].text)[0]
    assert mail in found[1].text
    family = re.fullmatch(r"Mr\. \w+ (\w+) met Frau \w+; Mr\. (\w+) left\. \d{16}", found[2].text)
    assert family[1] == family[2]
    card = re.search(r"\d{4} \d{4} \d{4} \d{4}", found[1].text)[0].replace(" ", "")
    assert card == found[2].text[-16:] and card[0] == "4"
    doubled = [int(d) * (2 - i % 2) for i, d in enumerate(card)]
    assert sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def test_persons_of_one_family_get_different_surrogates(spark):
    # All persons are made up for the test.
    names = [f"{title} {a}{b} {family}" for title, family in (("Mr.", "Smith"), ("Госпожа", "Иванова")) for a in ("Ab", "Ed", "Jo", "Ul") for b in ("an", "el", "in", "os")]
    docs = spark.createDataFrame([(f"{name}, then",) for name in names], "text string")
    found = [r.text for r in surrogates.replace_personal_data(docs, "a key").collect()]
    assert len(set(found)) == len(names)
    assert len({text.split()[2] for text in found}) == 2


def test_european_phones_and_names_without_title_are_replaced(spark):
    # All persons and numbers are made up for the test.
    phones = [
        "+33 1 23 45 67 89", "+34 612 34 56 78", "+41 44 123 45 67", "01 23 45 67 89", "01.23.45.67.89", "0123456789", "030 1234567",
        "(030) 1234567", "0171/2345678", "030 123 45 67", "612 34 56 78", "91 123 45 67", "612 345 678", "+49 30 1234567", "+49 (0)30 1234567",
    ]
    kept = ["on 01.02.2024, 01/02/2024 or 2024-01-02 at 09:30", "3.0123456789 or 1 234 567 of 12345"]
    names = "Smith spoke. Mr. John Smith left. Smith came back, John Smith too; Smithson and John's did not."
    docs = spark.createDataFrame(list(enumerate([*(f"Tel. {x}, now" for x in phones), *kept, names])), "i int, text string")
    found = [(r.text, r.n_replaced) for r in surrogates.replace_personal_data(docs, "a key").orderBy("i").collect()]
    for phone, (text, n) in zip(phones, found, strict=False):
        assert n == 1 and phone not in text and re.sub(r"\d", "9", text) == re.sub(r"\d", "9", f"Tel. {phone}, now"), (phone, text)
    assert found[len(phones) : -1] == [(text, 0) for text in kept]
    text, n = found[-1]
    given, family = re.search(r"Mr\. (\w+) (\w+) left", text).groups()
    assert text == names.replace("Smithson", "#").replace("Smith", family).replace("John", given).replace("#", "Smithson") and n == 5


def test_several_given_names_have_a_surrogate_each(spark):
    # All persons are made up for the test.
    texts = ["Mr. John Paul Smith left. Paul came back, John too.", "Mr. John Karl Theodor Weber and Frau Anna-Lena Weber", None, ""]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    found = [r.text for r in surrogates.replace_personal_data(docs, "a key").orderBy("i").collect()]
    john, paul, smith = re.match(r"Mr\. (\w+) (\w+) (\w+) left", found[0]).groups()
    assert found[0] == f"Mr. {john} {paul} {smith} left. {paul} came back, {john} too."
    assert len({john, paul, smith}) == 3 and found[1].split()[1] == john
    assert found[2:] == texts[2:]
    assert surrogates.replace_personal_data(docs.limit(0), "a key").count() == 0


def test_secrets_in_paths_wrapped_lines_and_long_data():
    # All secrets are made up for the test.
    secret = b"token = abcdef123456 and more words to fill the line, " * 3
    encoded = base64.b64encode(secret).decode()
    path = f"see https://host.example/files/{encoded.rstrip('=')}/x"
    wrapped = "\n".join(encoded[i : i + 64] for i in range(0, len(encoded), 64))
    for text, part in ((path, encoded.rstrip("=")), (f"key:\n{wrapped}\nend", wrapped)):
        start = text.index(part)
        assert (start, "assign", start + len(part)) in secret_scan.find_secrets(text)[1]
    # Fifty million characters behind a short text, the secret last.
    packed = base64.b64encode(zlib.compress(b"x " * 25_000_000 + secret)).decode()
    assert (0, "assign", len(packed)) in secret_scan.find_secrets(packed)[1]


def test_long_runs_and_broken_markup_are_read_once():
    start = time.monotonic()
    for text in ("%41 " + "x" * 5_000_000, "\\u0041 " + "y" * 5_000_000, "%41" * 1_000_000, "a" * 5_000_000 + "%41%"):
        secret_scan.find_secrets(text)
    for page in ("<a " * 1_500_000, "<script " * 600_000, "<!x" * 1_500_000, '<a b="' * 800_000, "<p>" * 1_500_000, "<!-- " * 1_000_000):
        main_text.main_text(page)
    assert time.monotonic() - start < 120


def test_only_the_marked_article_stays_and_all_of_it():
    body = "A paragraph that is long enough to count as the text of an article, with a few more words."
    legal = "<p>All rights in this text are reserved by the owners of the site, who may enforce them anywhere.</p>"
    page = f"<article><p>{body}</p><p>So <math><mi>x</mi></math> holds.</p><p id='search'>Searching.</p></article>{legal}"
    assert main_text.main_text(page) == f"{body}\nSo x holds.\nSearching."


def test_pages_and_secrets_of_empty_tables_and_clashing_columns(spark):
    docs = spark.createDataFrame([(1, None, 5), (2, "", 5), (2, "AKIA" + "Z" * 16, 5)], "doc_id int, text string, n_hex int")  # made up
    found = secret_scan.scan_secrets(docs).collect()
    assert sorted((r.doc_id, r.n_access, r.n_hex, r.spans) for r in found) == [(1, 0, 0, ""), (2, 0, 0, ""), (2, 1, 0, "access:0:20")]
    assert secret_scan.scan_secrets(docs.limit(0)).count() == 0
    pages = docs.withColumnRenamed("text", "html").withColumnRenamed("n_hex", "n_chars")
    assert {(r.text, r.n_chars) for r in main_text.extract_main_text(pages.where("doc_id = 1 OR html = ''")).collect()} == {("", 0)}
    assert main_text.extract_main_text(pages.limit(0)).count() == 0
