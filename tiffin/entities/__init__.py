"""Business entities parsed from raw rows: their typed columns, validation errors and current state.

Terminology used throughout the library:

version   A document row updated after the load start time. Rows with an older or null update time are never loaded.
record    A feed row whose payload is a JSON object with a business key.
event     An outbox row, deduplicated by id. A payment is an event of the payment type.
current   An entity's latest version by update time, then seq; or a key's record with the highest seq.
arrival   The minimum seq across an entity's versions or a key's records.
valid     Has none of the validation errors defined in `tiffin.entities.faults`.
known     Currently valid, and references only entities that are themselves known.
"""
