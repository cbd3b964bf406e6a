"""Batch processing of the amendment feed, a change feed of vehicle inserts, updates and deletes.

Amendments arrive out of order and may be duplicated. Each vehicle's amendments are applied in order
of ``filed_ts``, then ``amendment_id``. Every change except a 'DELETE' has the full vehicle row.
"""
