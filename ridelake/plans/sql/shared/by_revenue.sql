round(sum(fare), 2) DESC NULLS LAST, avg(party) DESC NULLS LAST
