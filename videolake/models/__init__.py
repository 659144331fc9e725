"""Video and channel models. Predictive models are trained on older videos and applied to newer ones."""
