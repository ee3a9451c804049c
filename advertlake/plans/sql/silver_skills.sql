-- One lower-cased skill row per listed item of each current reply.
WITH {star}
SELECT id, skill FROM silver_skill
