"""Machine learning models trained on the modelled historical data.

Features come from windows that end before the target period, and models are trained on earlier periods only.
Each result includes both actual and predicted values, so it also serves as a holdout evaluation.
"""
