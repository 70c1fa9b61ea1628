"""Decoders for landed vendor payloads.

Every decoder returns one row per payload with ``payload_id``, ``vendor_symbol``, ``ingest_seq``, a
``status`` and, if that is ``ok``, the typed ``rows``. Each payload is validated as a single row
before it is exploded, so an invalid cell rejects only that payload and no shuffle is needed.
"""
