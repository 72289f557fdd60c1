SELECT from_x AS cell_x, from_y AS cell_y, {{measures}} FROM {{silver}} GROUP BY ALL
