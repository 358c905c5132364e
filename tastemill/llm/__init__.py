"""Prepare a text corpus for training a language model.

Each operator is a module of DataFrame transformations:

* Filtering: `quality_rules`, `quality_classifier`, `language_id`.
* Near-duplicate detection: `spot_signatures`, `jaccard_join`.
* Dataset preparation: `quotations`, `token_counts`, `mixing`, `packing`, `sharding`.

`queries` applies them to a data directory. Nothing else in the library imports this package.

Unless documented otherwise, an operator treats null text as empty, returns no rows for empty input,
and passes other columns through. Added columns replace existing columns with the same name.
"""
