SELECT discipline FROM disciplines
