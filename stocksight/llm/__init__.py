"""Operators for building language-model training corpora.

Each module holds one operator on document tables: ``quality``, ``lines``,
``near_duplicates``, ``decontaminate``, ``packing``, ``fingerprints``,
``passages``, ``secrets``, ``language_model``, ``substrings``, ``exact_copies``,
``filter_audit`` and ``vector_codes``. ``queries``
applies them with production parameters to the tables under a root folder.
"""
