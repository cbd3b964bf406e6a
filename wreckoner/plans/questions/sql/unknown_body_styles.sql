-- Body styles that stand for "no information". The last has two spaces after OTHER.
('NA', 'NOT REPORTED', 'UNKNOWN', 'OTHER  (EXPLAIN IN NARRATIVE)')
