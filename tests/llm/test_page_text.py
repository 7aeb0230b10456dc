import random
from functools import cache

from tickflow.llm.page_text import extract_main_text, main_lines, page_lines, shared_lines

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var t="</p>";</script></head><body>
<nav><ul><li><a href="/a">Menu {n}</a></li></ul></nav><!-- note --><div class="ad">Buy {n}</div><div class="cookie-banner">OK?</div>
<article class="post"><h1>Title &amp; {n}</h1><p><b>Bold</b>ly said.<br>Next&nbsp;line<p>Second
  part &lt;b&gt; caf&eacute;</p><form>mail</form><div class="comments"><p>First!</p></div><p>End.</p></article>
<aside>More</aside><footer>&copy; host</footer>"""
SCHEMA = "page_id long, url string, html string"


def longest(a, b):
    @cache
    def length(i, j):
        if i == len(a) or j == len(b):
            return 0
        return length(i + 1, j + 1) + 1 if a[i] == b[j] else max(length(i + 1, j), length(i, j + 1))

    return length(0, 0)


def test_alignment_is_a_longest_common_subsequence():
    rng = random.Random(0)
    for _ in range(400):
        a, b = ([rng.choice("abcde") for _ in range(rng.randint(0, 14))] for _ in range(2))
        shared = [a[i] for i in sorted(shared_lines(a, b))]
        assert len(shared) == longest(tuple(a), tuple(b))
        rest = iter(b)
        assert all(line in rest for line in shared)


def test_article_text_of_similar_pages(spark):
    pages = [(i, f"https://host.example.com/en/{i}", PAGE.format(n=i)) for i in range(40)]
    rows = extract_main_text(spark.createDataFrame(pages, SCHEMA)).collect()
    assert len(rows) == 40
    for r in rows:
        assert r["text"] == f"Title & {r['page_id']} Boldly said. Next line Second part <b> café End."
        assert r["n_chars"] == len(r["text"])


def test_template_lines_of_pages_without_article_go(spark):
    page = "<div>Site name</div><div>Welcome back</div><p>Story {n} begins.</p><p>It ends {n}.</p><div>Imprint</div>"
    pages = [(i, f"http://plain.example.org/{i}?q=1#top", page.format(n=i)) for i in range(5)]
    pages.append((9, "http://alone.example.net/", "<p>Only page</p>"))
    rows = {r["page_id"]: r["text"] for r in extract_main_text(spark.createDataFrame(pages, SCHEMA).coalesce(1)).collect()}
    assert rows[9] == "Only page"
    assert sum(rows[i] == f"Story {i} begins. It ends {i}." for i in range(5)) >= 4


def test_odd_pages(spark):
    long = "<article>" + "<p>line</p>" * 20_000 + "</article>"
    odd = [(1, None, None), (2, "", ""), (3, "no url", "plain text"), (4, "http://x/", "<nav>open"), (5, "http://x/", long), (5, "http://x/", long)]
    rows = extract_main_text(spark.createDataFrame(odd, SCHEMA)).collect()
    got = {r["page_id"]: r["text"] for r in rows}
    assert len(rows) == 6 and (got[1], got[2], got[3], got[4]) == ("", "", "plain text", "")
    assert got[5] == " ".join(["line"] * 20_000)
    assert extract_main_text(spark.createDataFrame([], SCHEMA)).count() == 0
    assert page_lines("</p></b><p>a</div>b") == [("a", 1), ("b", 1)]


def test_an_article_within_a_side_part_is_found():
    story = "<article><p>The story.</p><div class='comments'><article>First!</article></div><p>Its end.</p></article>"
    for page in (
        f"<body class='menu-open'><nav>Menu</nav>{story}</body>",
        f"<body><p>Site</p><div class='sidebar-left'><ul><li>Menu</ul>{story}</div></body>",
    ):
        assert main_lines(page_lines(page), []) == ["The story.", "Its end."]
    teaser = "<p>A story without an article element.</p><div class='related'><article>Teaser</article></div>"
    assert main_lines(page_lines(teaser), []) == ["A story without an article element."]
