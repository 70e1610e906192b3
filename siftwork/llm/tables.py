"""Table definitions for a training corpus."""

from siftwork.sources.tables import WEB_PAGES, Table

PAGES = WEB_PAGES
TEXTS = Table(
    "documents", "doc_id bigint, text string", row_id="doc_id", extensible=True
)
DOCUMENTS = Table(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
    optional=("n_chars",),
    row_id="doc_id",
    extensible=True,
)
LABELS = Table("labels", "doc_id bigint, quality int, toxic int")
DOMAIN_LABELS = Table("domain_labels", "doc_id bigint, domain string")
EMBEDDINGS = Table("embeddings", "vec_id bigint, embedding array<float>")
