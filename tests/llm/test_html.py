"""Block cutting, the recurrent labeller's gradients, and extraction from pages made up for the tests."""

import numpy as np

from cloudtally.llm import html_extraction
from cloudtally.llm.html_blocks import blocks
from cloudtally.llm.lstm import BlockLabeller
from tests.llm.rows import prose


def test_blocks():
    page = (
        "<!DOCTYPE html><title>no</title><style>p{}</style><body class='x-main'><!-- <p>no</p> --><p>One &amp; <b>two\n three</b>"
        "<p>Four<br>five &lt;x&gt;<script>if (a<b) '</p>'</script></p><div id=side><a href='a>b'>link</a></div>tail &eacute;"
    )
    found = blocks(page)
    assert [b.text for b in found] == ["One & two three", "Four five <x>", "link", "tail é"]
    assert found[0].path == ("body", "x", "main", "p") and found[2].path == ("body", "x", "main", "div", "side")
    assert found[2].linked == 1.0 and found[0].linked == 0.0
    assert blocks(None) == blocks("") == blocks("<p> </p><br>") == []
    assert [b.text for b in blocks("<p title=\"open>text</p>")] == ["text"]


def test_gradients_match_finite_differences():
    model, rng = BlockLabeller(5, 4), np.random.default_rng(0)
    for direction in (model.forward, model.backward):
        for name in ("inputs", "last", "constant"):
            setattr(direction, name, getattr(direction, name).astype(float))
    model.score, model.constant = model.score.astype(float), model.constant.astype(float)
    rows, lengths, labels = rng.normal(size=(15, 5)), np.array([3, 7, 1, 4]), rng.integers(0, 2, 15).astype(float)
    labels[2] = np.nan

    def loss():
        p, known = model.predict(rows, lengths), ~np.isnan(labels)
        return -np.mean(np.log(np.where(labels[known] == 1, p[known], 1 - p[known])))

    for weights, gradient in zip(model.parameters(), model.gradients(rows, labels, lengths), strict=True):
        at = tuple(rng.integers(0, n) for n in weights.shape)
        kept = weights[at]
        weights[at] = kept + 1e-5
        more = loss()
        weights[at] = kept - 1e-5
        less = loss()
        weights[at] = kept
        assert abs((more - less) / 2e-5 - gradient[at]) < 1e-6


def page(seed: int, plain: bool = False) -> tuple[str, str]:
    """A page with menu, advert, article, comments and footer, and its article's text; ``plain`` without telling names."""
    body = [prose(seed * 10 + k, 25 + 5 * k) for k in range(3 + seed % 4)]
    menu = "".join(f"<li><a href='/{k}'>{prose(seed + k, 1)}</a></li>" for k in range(5))
    article = "".join(f"<p>{p}</p>" for p in body)
    parts = [("nav", f"<ul>{menu}</ul>"), ("div class='ad'", prose(seed, 4)), ("article", article), ("footer", f"&copy; {prose(seed, 5)}")]
    html = "".join(f"<{'div' if plain else tag}>{inner}</{'div' if plain else tag.split()[0]}>" for tag, inner in parts)
    return f"<html><body>{html}</body></html>", "\n".join(body)


def test_extraction(spark):
    made = [page(i) for i in range(150)]
    rows = [(i, f"u{i}", html, "old") for i, (html, _) in enumerate(made)] + [(900, None, None, None), (901, "u", "", None), (901, "u", "", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = html_extraction.extract_text(pages)
    assert found.columns == pages.columns
    texts = {r["page_id"]: r["text"] for r in found.collect()}
    assert texts == {i: text for i, (_, text) in enumerate(made)} | {900: "", 901: ""}
    assert html_extraction.extract_text(pages.limit(0)).count() == 0


def test_pages_without_any_names_are_kept_whole():
    labeller = html_extraction.train_labeller(["<p>One</p><p>Two</p>", None])
    assert html_extraction.main_texts(labeller, ["<p>One</p><div>Two</div>", ""]) == ["One\nTwo", ""]


def test_names_around_the_article_do_not_hide_it():
    labeller = html_extraction.train_labeller([page(i)[0] for i in range(200)])
    for start, end in (("<body class='has-sidebar'>", "</body>"), ("<body><form>", "</form></body>")):
        made = [page(i) for i in range(300, 330)]
        wrapped = [html.replace("<body>", start).replace("</body>", end) for html, _ in made]
        assert html_extraction.main_texts(labeller, wrapped) == [text for _, text in made]


def test_labeller_works_without_names():
    labeller = html_extraction.train_labeller([page(i)[0] for i in range(200)])
    unseen = [page(i, plain=True) for i in range(300, 340)]
    found = html_extraction.main_texts(labeller, [html for html, _ in unseen])
    wrong = sum(len(set(a.split("\n")) ^ set(text.split("\n"))) for a, (_, text) in zip(found, unseen, strict=True))
    assert wrong / sum(len(blocks(html)) for html, _ in unseen) < 0.03
