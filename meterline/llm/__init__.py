"""Preparing text corpora for language-model training.

Each module holds one operator that works on any DataFrame with an id and a
text (or vector, or page) column, and one ``run_...`` function that applies
it to a whole table:

* ``pseudonyms``: replace personal numbers, dates and addresses by keyed
  pseudonyms of the same format.
* ``token_files``: encode documents into binary token files with compact
  document boundaries.
* ``near_copies``: group near-copies by SimHash fingerprints.
* ``main_text``: extract the article text of web pages.
* ``decontamination``: find benchmark items inside documents.
* ``quality``: score document quality from text statistics.
* ``neighbours``: nearest vectors by cosine.
* ``packing``: pack token sequences into fixed training windows.
* ``web_archive``: write pages to WARC files with a searchable index.
* ``shared_passages``: remove passages that an earlier document has.
* ``repeated_lines``: drop lines that many documents share.
* ``vector_codes``: short codes for vectors from learned codebooks.
* ``conversation_repair``: mend the order of turns with the cheapest edits.

Nothing else in the library imports this package.
"""
