"""Operators that turn a web corpus into training data for language models.

Documents are rows with an integer `doc_id` and a `text`. Throughout the package, null text is treated as empty and
every row is a separate document, even if its id is null or duplicated. Nothing else in the library imports this
package.
"""
