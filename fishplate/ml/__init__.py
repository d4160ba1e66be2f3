"""Classification, clustering and model evaluation.

Single models are fitted with MLlib. MLlib fits one model per call, so when a job needs many (a tree per
region, an SVM per label, several k-means initializations) they are fitted together in shared passes over the data.
"""
