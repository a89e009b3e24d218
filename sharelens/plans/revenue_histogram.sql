WITH {{revenue_values}}, {{histogram}}
SELECT bin, lower, upper, count FROM histogram
