"""An interpolated modified Kneser-Ney language model: `training` fits it and `model` scores texts with it."""
