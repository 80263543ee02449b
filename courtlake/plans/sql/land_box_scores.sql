SELECT DISTINCT * FROM box_scores
