"""Jobs on property damage claims, for predicting whether a claim leads to work and how much it will cost."""
