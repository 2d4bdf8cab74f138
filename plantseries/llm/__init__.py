"""Corpus preprocessing for language-model training: extraction, filtering, deduplication and tokenization.

Document operators read ``doc_id`` and ``text``. They share these rules, and each documents any additional ones:

- Null text is treated as empty. Texts are never truncated.
- Ids may be null or duplicated. A document is identified by the combination of its id and text.
- Extra columns are ignored regardless of their names, and filters pass them through unchanged.
- Empty input produces an empty result with the usual schema.
"""

from plantseries.storage.files import register_pickle_by_value

register_pickle_by_value(__name__)
