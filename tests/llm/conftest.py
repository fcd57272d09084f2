import pytest

from tests.llm.support import odd_texts, generate_text, words, write_table


@pytest.fixture(scope="session")
def odd_text_dir(tmp_path_factory):
    """Directory of small synthetic text tables covering edge cases."""
    output_dir = tmp_path_factory.mktemp("odd-texts")
    texts = odd_texts()
    sources = ["one.example", "two.example", None]
    benchmark_texts = [
        generate_text(70, 1),
        " ".join(words(generate_text(400, 2))[5:12]),
        "SPAM spam",
        "one",
        "?!",
        "",
        None,
    ]
    tables = {
        "documents": [
            {
                "doc_id": doc_id,
                "text": text,
                "source": sources[i % 3],
                "n_chars": len(text or ""),
            }
            for i, (doc_id, text) in enumerate(texts.items())
        ],
        "labels": [
            {"doc_id": doc_id, "toxic": [0, 1, None, 0][i % 4]}
            for i, doc_id in enumerate(texts)
        ],
        "benchmark": [
            {"item_id": 8 + i, "text": text}
            for i, text in enumerate(benchmark_texts * 2)
        ],
        "pages": [
            {"page_id": page_id, "url": None, "html": text}
            for page_id, text in texts.items()
        ],
    }
    for name, rows in tables.items():
        write_table(output_dir, name, rows)
    return str(output_dir)


@pytest.fixture(params=["data_dir", "odd_text_dir"])
def text_dir(request):
    """Data directory, parametrized over the realistic and edge-case tables."""
    return request.getfixturevalue(request.param)
