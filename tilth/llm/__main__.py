from tilth.llm.cli import main

main()
